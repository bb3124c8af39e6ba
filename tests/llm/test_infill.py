"""Fill-in-the-middle texts against a plain slicing of the same text, and back again."""

import hashlib

from pyspark.sql import functions as F
from rows import SCHEMA, odd_texts, table

from logpulse.llm.infill import fill_in_middle, restored_text


def sliced(doc_id: int, text: str) -> tuple:
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    one, two, three, four = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    low, high = sorted((one % (len(text) + 1), two % (len(text) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or three % 100 >= 90:
        return len(text), "plain", None, None, text
    prefix, middle, suffix = "<P>" + text[:low], "<M>" + text[low:high], "<S>" + text[high:]
    if four % 100 < 20:
        return len(text), "spm", low, high - low, suffix + prefix + middle
    return len(text), "psm", low, high - low, prefix + suffix + middle


def test_texts_are_cut_as_by_slicing_and_can_be_restored(spark):
    # Made-up texts that hold a mark, or pieces of one.
    texts = odd_texts() + ["a <P> b", "<", "<S", "S><M", "<<P", ">P<" * 50] + ["tail\r\n", "\n", "🙂" * 7]
    docs = table(spark, texts)
    rows = fill_in_middle(docs).withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert tuple(r)[1:6] == sliced(r.doc_id, text)
        assert r.restored == text
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_units_can_be_words(spark):
    docs = table(spark, ["one two  three four", " ends with space ", ""] * 20)
    for r in fill_in_middle(docs, unit=r"\s*\S+").collect():
        assert r.n == (4, 0, 0)[r.doc_id % 3]
        if r.n and r.form != "plain":
            assert r.prefix_chars in (0, 3, 7, 14, 19) and r.prefix_chars + r.middle_chars in (0, 3, 7, 14, 19)
        elif not r.n:
            assert r.form == "plain"


def test_missing_ids_repeated_rows_and_empty_tables(spark):
    text = "the same text every time"
    docs = spark.createDataFrame([(i, text, *[None] * 10) for i in (None, None, 7, 7)], SCHEMA)
    rows = fill_in_middle(docs).distinct().collect()
    assert sorted(str(r.doc_id) for r in rows) == ["7", "None"]
    assert fill_in_middle(docs.where("false")).collect() == []
