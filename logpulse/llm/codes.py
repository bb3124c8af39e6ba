"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a small codebook.

Codebooks are fitted by Lloyd's rounds over all vectors, in whole numbers, so
that results are exact and don't depend on how rows are split. Between rounds
each part keeps its entry and its distance. Where that entry has not moved,
only the moved ones can have come closer, and just those are compared; other
parts look through the whole codebook again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.llm.common import saved

#: Parts of a vector, entries in the codebook of each (256 at most), and rounds in which entries move.
PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Components are measured in steps of one in so many.
STEPS = 256
#: Components are limited to this many steps, so that distances fit 64 bits.
LIMIT = 1 << 28


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def whole_steps(vectors: pa.ListArray, width: int) -> np.ndarray:
    """The vectors in whole steps, rounded down, and filled up with zeros to width components."""
    sizes = np.diff(vectors.offsets.to_numpy())
    table = np.zeros((len(vectors), width), np.int32)
    steps = np.floor(np.float64(STEPS) * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    table[np.arange(width) < sizes[:, None]] = np.clip(steps, -LIMIT, LIMIT)
    return table


def _distances(part: np.ndarray, book: np.ndarray) -> np.ndarray:
    total = np.zeros((len(part), len(book)), np.int64)
    for own, entry in zip(part.T.astype(np.int64), book.T):
        total += (own[:, None] - entry) ** 2
    return total


def nearest(part: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row, the first of several, and its squared distance."""
    far = _distances(part, book)
    best = far.argmin(axis=1)
    return best, far[np.arange(len(part)), best]


def nearest_again(part: np.ndarray, best: np.ndarray, least: np.ndarray, book: np.ndarray, moved: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What nearest gives, from its result for a book of which only the moved entries have changed since."""
    best, least = best.copy(), least.copy()
    lost, active = moved[best], np.flatnonzero(moved)
    if lost.any():
        best[lost], least[lost] = nearest(part[lost], book)
    if len(active) and not lost.all():
        at, far = nearest(part[~lost], book[active])
        entry, old, own = active[at], best[~lost], least[~lost]
        closer = (far < own) | ((far == own) & (entry < old))
        best[~lost], least[~lost] = np.where(closer, entry, old), np.where(closer, far, own)
    return best, least


def _assigned(books: np.ndarray, before: np.ndarray | None) -> Column:
    """entries and distances of column steps, as bytes; given the books before, only what may have changed is compared."""

    @F.arrow_udf("struct<entries:binary,distances:binary>")
    def assign(steps: pa.Array, entries: pa.Array, distances: pa.Array) -> pa.Array:
        parts = np.frombuffer(b"".join(steps.to_pylist()), np.int32).reshape(len(steps), len(books), -1)
        if before is None:
            pairs = [nearest(parts[:, i], book) for i, book in enumerate(books)]
        else:
            old = np.frombuffer(b"".join(entries.to_pylist()), np.uint8).reshape(len(steps), -1)
            far = np.frombuffer(b"".join(distances.to_pylist()), np.int64).reshape(len(steps), -1)
            moved = (books != before).any(axis=2)
            pairs = [nearest_again(parts[:, i], old[:, i], far[:, i], book, moved[i]) for i, book in enumerate(books)]
        best, least = (np.stack(x, axis=1) for x in zip(*pairs))
        rows = [[r.tobytes() for r in best.astype(np.uint8)], [r.tobytes() for r in least]]
        return pa.StructArray.from_arrays([pa.array(r, pa.binary()) for r in rows], ["entries", "distances"])

    return assign("steps", "entries", "distances")


def _sums(parts: int, entries: int, size: int):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts, entries, size), np.int64), np.zeros((parts, entries, 1), np.int64)
        for batch in batches:
            table = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32).reshape(-1, parts, size)
            best = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(-1, parts)
            for i in range(parts):
                np.add.at(sums[i], best[:, i], table[:, i])
                np.add.at(counts[i], best[:, i], 1)
        at = np.flatnonzero(np.broadcast_to(counts, sums.shape))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (at, sums.ravel()[at], np.broadcast_to(counts, sums.shape).ravel()[at])], ["at", "total", "n"])

    return add


def moved_books(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each used entry at the mean, rounded down, of the parts assigned to it.

    The driver receives one row for each number of the codebooks, however many vectors there are.
    """
    sums = rows.select("steps", "entries").mapInArrow(_sums(*books.shape), "at bigint, total bigint, n bigint")
    books = books.copy()
    for r in sums.groupBy("at").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        books.ravel()[r["at"]] = r.total // r.n
    return books


def first_books(rows: DataFrame, parts: int, entries: int) -> np.ndarray:
    """Codebooks made of the parts of the vectors with the smallest vec_ids; one without an id comes last."""
    ids = F.broadcast(rows.select("vec_id").distinct().orderBy(F.col("vec_id").asc_nulls_last()).limit(entries).withColumnRenamed("vec_id", "id"))
    start = rows.join(ids, F.col("vec_id").eqNullSafe(F.col("id"))).groupBy("id").agg(F.min("steps").alias("steps"))
    start = start.orderBy(F.col("id").asc_nulls_last()).collect()
    table = np.frombuffer(b"".join(r.steps for r in start), np.int32).reshape(len(start), parts, -1)
    return np.ascontiguousarray(table.transpose(1, 0, 2), np.int64)


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks by part, entry and component.

    vectors: vec_id, embedding and label. The table has vec_id, label, code (an
    entry for each part, as bytes) and error, the squared distance between the
    vector and what its code stands for, in steps. Vectors that are null or hold
    a null or non-finite component are left out. Vectors shorter than the
    longest one, or than a multiple of parts, count as zero from their end on.
    Rows that repeat a vec_id are all encoded, and start one entry. Other columns
    are ignored; an empty table gives an empty result and no codebooks.
    """
    rows = vectors.where(usable(F.col("embedding"))).select("vec_id", "label", "embedding")
    longest = rows.agg(F.max(F.size("embedding"))).first()[0]
    width = max(1, -(-(longest or 0) // parts)) * parts

    @F.arrow_udf("binary")
    def steps(arrays: pa.Array) -> pa.Array:
        return pa.array([r.tobytes() for r in whole_steps(arrays, width)], pa.binary())

    nothing = F.lit(None).cast("binary")
    rows = rows.select("vec_id", "label", steps("embedding").alias("steps"), nothing.alias("entries"), nothing.alias("distances"))
    if longest is None:
        return rows.select("vec_id", "label", F.col("entries").alias("code"), F.lit(0).cast("bigint").alias("error")), np.zeros((parts, 0, 1), np.int64)
    books, before = first_books(rows, parts, entries), None
    columns = ["vec_id", "label", "steps"]
    for _ in range(rounds):
        rows = saved(rows.select(*columns, _assigned(books, before).alias("new")).select(*columns, "new.*"))
        before, books = books, moved_books(rows, books)
    rows = rows.select("vec_id", "label", _assigned(books, before).alias("new"))

    @F.arrow_udf("bigint")
    def total(distances: pa.Array) -> pa.Array:
        return pa.array([int(np.frombuffer(d, np.int64).sum()) for d in distances.to_pylist()], pa.int64())

    return rows.select("vec_id", "label", F.col("new.entries").alias("code"), total("new.distances").alias("error")), books
