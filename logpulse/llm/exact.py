"""Exact duplicate documents, with frequent texts settled before the shuffle.

Texts are equal when their digests without white space are. A Misra-Gries
summary of each task's digests finds those that many documents share. Their
counts and winners are then computed exactly and sent to every task, so that
copies of a frequent text never meet in one place; all others are grouped by
an ordinary shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.llm.common import one_row_each, only_ids, saved, whole_text

#: Counters of a summary: a digest held by over 2 / COUNTERS of all rows is always found.
COUNTERS = 1_000


def _reduced(digests: pa.Array, counts: np.ndarray, keep: int) -> tuple[pa.Array, np.ndarray]:
    """At most keep counters, after taking the next largest count off each."""
    if len(counts) <= keep:
        return digests, counts
    counts = counts - np.partition(counts, -keep - 1)[-keep - 1]
    return digests.filter(pa.array(counts > 0)), counts[counts > 0]


def _summary(keep: int):
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests, counts = pa.array([], pa.binary()), np.zeros(0, np.int64)
        for batch in batches:
            new = pc.value_counts(batch.column(0))
            table = pa.table({
                "digest": pa.concat_arrays([digests, new.field("values").cast(pa.binary())]),
                "n": np.concatenate((counts, new.field("counts").to_numpy())),
            }).group_by("digest").aggregate([("n", "sum")])
            digests, counts = _reduced(table["digest"].combine_chunks(), table["n_sum"].to_numpy(), keep)
        yield pa.RecordBatch.from_arrays([digests, pa.array(counts)], ["digest", "n"])

    return summarise


def frequent_digests(rows: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """The digests of a column that surely stand in 1 / counters of all rows; at most counters rows.

    Each task's summary undercounts by at most its rows / counters, so every
    digest in 2 / counters of all rows is among them.
    """
    total = rows.count()
    seen = rows.select("digest").mapInArrow(_summary(counters), "digest binary, n bigint")
    return seen.groupBy("digest").agg(F.sum("n").alias("n")).where(F.col("n") * counters >= max(total, 1)).select("digest")


def exact_groups(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Each document's group of equal texts and the one of them that stays.

    Texts are equal if they are so without the characters [\\x20\\x09-\\x0D];
    null counts as empty, and empty texts are equal. The text with most code
    points stays, of several the one with the smallest doc_id. Texts without a
    doc_id stay only if no text of their group has one, and then all together. Returns doc_id,
    keep_id, group_size, kept and text_sha256 for each row of docs; rows that
    repeat a doc_id stay or go together. Other columns are ignored.
    """
    bare = F.translate(whole_text(), " \t\n\x0b\x0c\r", "")
    rows = saved(docs.select("doc_id", F.unhex(F.sha2(bare, 256)).alias("digest"), F.length(whole_text()).alias("n_chars")))
    best = (F.count("*").alias("group_size"), F.max(F.struct(F.col("doc_id").isNotNull().alias("has_id"), "n_chars", (-F.col("doc_id")).alias("minus_id"))).alias("best"))
    often = F.broadcast(saved(frequent_digests(rows, counters)))
    winners = F.broadcast(rows.join(often, "digest", "left_semi").groupBy("digest").agg(*best))
    settled = rows.join(winners, "digest")
    rest = rows.join(often, "digest", "left_anti")
    grouped = rest.join(rest.groupBy("digest").agg(*best), "digest")
    keep = -F.col("best.minus_id")
    return settled.unionByName(grouped).select(
        "doc_id", keep.alias("keep_id"), "group_size", F.col("doc_id").eqNullSafe(keep).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """docs with one document of each group of equal texts.

    Of rows that repeat a doc_id one stays. Those without a doc_id can't be told apart and all stay.
    """
    return only_ids(one_row_each(docs), exact_groups(docs).where("kept")).unionByName(docs.where("doc_id is null"))
