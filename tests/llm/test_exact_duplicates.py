"""Exact duplicates against a direct grouping of normalised texts."""

import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F
from rows import odd_texts, prose, table

from logpulse.llm.exact import drop_exact_duplicates, exact_groups, frequent_digests


def plain_groups(texts):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append(i)
    out = {}
    for bare, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(texts[i] or ""), i))
        out |= {i: (keep, len(ids), i == keep, hashlib.sha256(bare.encode()).hexdigest()) for i in ids}
    return out


def test_groups_with_and_without_frequent_texts(spark):
    texts = odd_texts() + [prose(2, 80).replace("\n", "\r\n"), "  one"]
    docs = table(spark, texts).repartition(5)
    for counters in (1, 20, 1000):
        found = {r[0]: tuple(r[1:]) for r in exact_groups(docs, counters).collect()}
        assert found == plain_groups(texts)


def test_summaries_find_all_frequent_digests_and_few_others(spark):
    rows = spark.range(10_000).select(F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id")).cast("string").cast("binary").alias("digest"))
    assert [bytes(r.digest) for r in frequent_digests(rows.repartition(7), 10).collect()] == [b"0"]
    assert frequent_digests(rows.limit(0), 10).count() == 0


def test_one_of_each_stays_with_its_columns(spark):
    docs = table(spark, odd_texts())
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in plain_groups(odd_texts()).values()}
    assert exact_groups(docs.limit(0)).count() == 0


def test_texts_without_an_id_displace_none_with_one(spark):
    docs = spark.createDataFrame([(None, "a b  "), (1, "a b"), (2, "ab"), (None, "c")], "doc_id bigint, text string")
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.kept) for r in exact_groups(docs).collect()) == [(0, 0, True), (0, 1, False), (1, 1, True), (2, 1, False)]
    assert sorted(r.doc_id or 0 for r in drop_exact_duplicates(docs).collect()) == [0, 0, 1]
