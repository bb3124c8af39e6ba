"""The text operators over a folder of small made-up tables."""

import hashlib

from logpulse.llm import queries


def test_vector_codes_add_up_errors_by_label(spark, tmp_path):
    rows = [(i, [float((i * 7 + j) % 11) / 10 for j in range(16)], (None, 1, 2)[i % 3]) for i in range(300)]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = queries.vector_codes(spark, str(tmp_path)).collect()
    assert sorted(r.vec_id for r in found) == list(range(300))
    sums = {}
    for r in found:
        sums[r.vec_id % 3] = sums.get(r.vec_id % 3, 0) + r.error
        assert len(r.code) == 32 and r.code == r.code.lower()
    assert all(r.label_error == sums[r.vec_id % 3] for r in found)
    assert len({r.codebooks_sha256 for r in found}) == 1


def test_archived_pages_name_the_page_they_repeat(spark, tmp_path):
    html = "<p>made-up page</p>" * 100
    spark.createDataFrame([(1, "u", html), (2, "u", html), (3, "u", None)], "page_id bigint, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    long, empty = hashlib.sha1(html.encode()).hexdigest(), hashlib.sha1(b"").hexdigest()
    assert sorted(map(tuple, queries.archived_pages(spark, str(tmp_path)).collect())) == [
        (1, 1_900, long, "revisit", 2), (2, 1_900, long, "response", None), (3, 0, empty, "response", None)]
