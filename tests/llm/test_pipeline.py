"""The corpus pipeline on made-up documents with copies, near copies and junk."""

import re
import sys
from pathlib import Path

from rows import prose, table

sys.path.insert(0, str(Path(__file__).parents[2]))

import corpus_pipeline


def test_stages_keep_columns_and_drop_copies_and_junk(spark, tmp_path):
    good = [prose(i, 200) for i in range(60)]
    junk = [re.sub(r"\s", "*** ", prose(i, 120).upper()) + "\n" for i in range(100, 140)]
    texts = good + junk + [good[0] + "  ", good[1] + " end", None, ""]
    docs = table(spark, texts)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i < 60), 0) for i in range(100)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
    # Document 100 is document 0 with more white space, and so the longer of the two.
    assert {r.doc_id for r in kept.collect()} == {*range(1, 60), 100}
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert result and all(r.ids for r in result)
