"""Small helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.session import shared_root

#: Rows up to which a side of a join may be sent to every executor.
BROADCAST_ROWS = 20_000
#: A key is frequent if it has one in so many of all rows or more.
FREQUENT_KEYS = 1_000


def saved(df: DataFrame) -> DataFrame:
    """The rows of df, computed once and kept in the shared checkpoint folder."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """df marked for broadcast if it has at most max_rows rows, else left to a shuffled join.

    df should be cheap to read again, such as a saved table.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def whole_text(column: str = "text") -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def looked_up(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """rows with the columns of table, which has each key once; rows without a match are left out.

    Keys of many rows are sent to every task, so that no task gets all rows of
    one. Both sides should be cheap to compute again.
    """
    counts = saved(rows.groupBy(key).agg(F.count("*").alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    often = F.broadcast(counts.where(F.col("n") * FREQUENT_KEYS >= total).select(key))
    common = rows.join(F.broadcast(table.join(often, key, "left_semi")), key)
    return common.unionByName(rows.join(often, key, "left_anti").join(table, key))


def words_inside(names: DataFrame, counts: DataFrame, shortest: int, longest: int) -> DataFrame:
    """Each distinct name with the counted words that stand anywhere in it.

    names: name; counts: word and times, each word once. Returns name and words,
    an array of (word, times), for the names that have any.
    """

    @F.arrow_udf("array<string>")
    def parts(names: pa.Array) -> pa.Array:
        sizes = range(shortest, longest + 1)
        return pa.array([list({n[a : a + k] for k in sizes for a in range(len(n) - k + 1)}) for n in names.to_pylist()], pa.list_(pa.string()))

    pairs = names.select("name", F.explode(parts("name")).alias("word"))
    return looked_up(pairs, counts, "word").groupBy("name").agg(F.collect_list(F.struct("word", "times")).alias("words"))


def only_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of docs whose doc_id is in ids, with the columns of docs.

    Documents are dealt out by id and looked up in a hash table of ids, so no
    text is sorted.
    """
    return docs.join(ids.select("doc_id").hint("shuffle_hash"), "doc_id", "left_semi").select(docs.columns)


def smallest_hashes(rows: DataFrame, keys: list[str], most: int) -> DataFrame:
    """At most `most` rows, or all: those whose keys hash below a limit that fits the number of rows.

    Every task keeps its own; nothing is sorted or gathered. The number comes out
    a little smaller, so that chance doesn't exceed it; rows of equal keys stay together.
    """
    total = rows.count()
    if total <= most:
        return rows
    share = max(0.0, most - 4 * most**0.5) / total
    return rows.where(F.pmod(F.xxhash64(*keys), F.lit(1 << 40)) < int(share * (1 << 40)))


def repeated_ids(docs: DataFrame) -> DataFrame:
    """The doc_ids that several rows have."""
    return saved(docs.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id"))


def one_row_each(docs: DataFrame) -> DataFrame:
    """docs with one of the rows that share a doc_id, and all of those without one.

    Only doc_ids are compared to find such rows, and only they are then grouped.
    """
    again = repeated_ids(docs)
    if again.isEmpty():
        return docs
    side = small_side(again)
    return docs.join(side, "doc_id", "left_anti").unionByName(docs.join(side, "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int, size: int) -> Iterator[list[np.ndarray]]:
    """The columns of ordered batches, joined to runs of size rows or more that split no group.

    Rows of a group are equal in the first `keys` columns.
    """
    held: list[list[np.ndarray]] = []
    rows, enough = 0, size
    for batch in batches:
        held.append([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        rows += batch.num_rows
        if rows < enough:
            continue
        columns = [np.concatenate(x) for x in zip(*held)]
        cut = int(np.argmax(np.logical_and.reduce([c == c[-1] for c in columns[:keys]])))
        if cut:
            yield [c[:cut] for c in columns]
        held, rows = [[c[cut:] for c in columns]], rows - cut
        enough = max(size, 2 * rows)  # so that a large group isn't joined anew for every batch
    if rows:
        yield [np.concatenate(x) for x in zip(*held)]
