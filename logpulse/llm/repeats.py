"""Removing byte passages that repeat, by a depth-limited radix sort of suffixes.

Suffixes are ordered only through as many bytes as make a repeat, by passes
over one digit after another, most significant first. Suffixes that still
share a group at the end are exactly the repeated windows.

Not every suffix enters the sort. Of the short grams inside any window the one
with the smallest hash is an anchor, and equal windows have equal anchors. The
first digit of the sort is that gram; the second is everything within reach of
it. Where both are equal, all windows around the anchor repeat. Only anchors
with equal grams in different surroundings, at the edges of repeats, are
sorted byte by byte.

No gram is sorted in one task however often it occurs. Anchors are dealt out by
ranges of gram and surroundings, so that a frequent gram spans many tasks, and
the edges of a frequent gram are grouped by each of their windows instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.llm.common import repeated_ids, saved, small_side, whole_groups, whole_text

#: Bytes of a gram; a power of two.
GRAM = 32
#: Bytes of text hashed at once; longer texts are taken in pieces.
PIECE = 1 << 17
#: Anchors among which a task looks for repeats before it passes them on.
BLOCK = 1_000_000
#: Suffixes sorted at once.
SUFFIXES = 1_000_000
#: Edges of one gram that a task sorts; those of more frequent grams are grouped by window.
GROUP = 100_000
_RANDOM = np.random.default_rng(1)
_LETTER = _RANDOM.integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTOR = _RANDOM.integers(1 << 63, size=8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _FACTOR[6]
    return x ^ (x >> np.uint64(29))


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from each place on."""
    value, size = _LETTER[data], 1
    while size < GRAM:
        value = value[:-size] * _FACTOR[size.bit_length() - 1] + value[size:]
        size *= 2
    return _mixed(value)


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """pick over each run of width values."""
    size = 1
    while 2 * size <= width:
        values, size = pick(values[:-size], values[size:]), 2 * size
    return pick(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def _anchors(pieces: list[tuple[int, bytes, int, int]], width: int) -> np.ndarray:
    """Anchors as rows of gram, surroundings, doc_id, place, first and last byte in reach.

    pieces: document, its text, and the part of it whose anchors are wanted.
    """
    grams, pad = width - GRAM + 1, bytes(width)
    parts, meta, at = [pad], [], width
    for doc, text, a, b in pieces:
        low, high = max(0, a - 2 * width), min(len(text), b + 2 * width)
        parts += [text[low:high], pad]
        meta.append((doc, at - low, a, b, len(text), at, high - low))
        at += high - low + width
    data = np.frombuffer(b"".join(parts), np.uint8)
    doc, shift, a, b, length, start, size = np.array(meta, np.int64).T
    hashes = _gram_hashes(data)
    outside = np.zeros(len(data) + 1, np.int32)  # places at which no window starts
    np.add.at(outside, start, 1)
    np.add.at(outside, start + np.maximum(size - width + 1, 0), -1)
    least = _sliding(np.minimum, hashes, grams)
    least[np.cumsum(outside[: len(least)]) == 0] = 0
    most = _sliding(np.maximum, np.concatenate((np.zeros(grams - 1, np.uint64), least, np.zeros(grams - 1, np.uint64))), grams)[: len(hashes)]
    places = np.flatnonzero((most == hashes) & (most > 0))
    of = np.searchsorted(start, places, side="right") - 1
    places, of = places[(inside := (places - shift[of] >= a[of]) & (places - shift[of] < b[of]))], of[inside]
    own = places - shift[of]
    first, last = np.maximum(own - (grams - 1), 0), np.minimum(own + width, length[of])
    around = _mixed((own - first).astype(np.uint64) * _FACTOR[5] + (last - own).astype(np.uint64))
    for step in [*range(-(grams - 1), width - GRAM, GRAM), width - GRAM]:
        around = _mixed(around * _FACTOR[7] + hashes[places + step])
    return np.stack((hashes[places].view(np.int64), around.view(np.int64), doc[of], own, first, last))


def _merged(doc: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of bytes, joined where they touch or overlap in a document."""
    order = np.lexsort((first, doc))
    doc, first, last = doc[order], first[order], last[order]
    if not len(doc):
        return doc, first, last
    number = np.cumsum(np.concatenate(([0], doc[1:] != doc[:-1]))) << 33
    reach = np.maximum.accumulate(last + number)
    new = np.flatnonzero(np.concatenate(([True], (first + number)[1:] > reach[:-1])))
    return doc[new], first[new], (reach - number)[np.concatenate((new[1:] - 1, [len(doc) - 1]))]


COLUMNS = "gram bigint, around bigint, doc_id bigint, place int, first int, last int"


def _batch(gram, around, doc, place, first, last) -> pa.RecordBatch:
    kinds = [np.int64] * 3 + [np.int32] * 3
    names = [c.split()[0] for c in COLUMNS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(x.astype(k)) for x, k in zip((gram, around, doc, place, first, last), kinds)], names)


def _settled(rows: np.ndarray, only_edges: bool) -> pa.RecordBatch:
    """Anchors with an equal one before them turned into runs to remove; the others stay.

    rows are ordered by gram, surroundings, document and place. Runs have place
    -1. With only_edges, anchors stay only if their gram has other surroundings
    too, or may have some beyond the first or last row.
    """
    gram, around, doc, place, first, last = rows
    same_gram = gram[1:] == gram[:-1]
    again = np.concatenate(([False], same_gram & (around[1:] == around[:-1]) & (place[1:] >= 0) & (place[:-1] >= 0)))
    run = (place < 0) | again
    cut = _merged(doc[run], first[run], last[run])
    stay = ~run
    if only_edges:
        kept = gram[stay]
        equal = np.concatenate(([True], kept[1:] == kept[:-1], [True]))
        stay[stay] = equal[1:] | equal[:-1]
    spread = _mixed(cut[0].view(np.uint64) * _FACTOR[7] + cut[1].astype(np.uint64)).view(np.int64)
    none = np.full(len(spread), -1)
    return _batch(*(np.concatenate((x[stay], y)) for x, y in zip(rows, (spread, none, cut[0], none, *cut[1:]))))


def _find_anchors(width: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        pieces: list[tuple[int, bytes, int, int]] = []
        size = found = 0

        def block() -> pa.RecordBatch:
            rows = np.concatenate(held, axis=1)
            held.clear()
            return _settled(rows[:, np.lexsort(rows[3::-1])], False)

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                for a in range(0, len(text) if len(text) >= width else 0, PIECE):
                    pieces.append((doc, text, a, min(a + PIECE, len(text))))
                    size += pieces[-1][3] - a
                    if size >= PIECE:
                        held.append(_anchors(pieces, width))
                        found += held[-1].shape[1]
                        pieces, size = [], 0
                    if found >= BLOCK:
                        yield block()
                        found = 0
        if pieces:
            held.append(_anchors(pieces, width))
        if held:
            yield block()

    return find


def repeated_windows(group: np.ndarray, data: np.ndarray, first: np.ndarray, last: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each row the part covered by windows that an earlier row of its group has at the same place.

    data: a row of bytes for each; first and last: the part of the row that is text.
    Returns the first and last byte, both 0 where nothing repeats.
    """
    digits = np.ndarray((len(data), data.shape[1] - 7), "<u8", np.ascontiguousarray(data), strides=(data.shape[1], 1))
    low, high = np.full(len(data), data.shape[1]), np.zeros(len(data), np.int64)
    starts = data.shape[1] - width + 1
    at_once = max(1, SUFFIXES // max(1, len(data)))
    for begin in range(0, starts, at_once):
        place, row = (x.ravel() for x in np.meshgrid(np.arange(begin, min(starts, begin + at_once)), np.arange(len(data)), indexing="ij"))
        good = (place >= first[row]) & (place + width <= last[row])
        place, row = place[good], row[good]
        bucket = place * (int(group.max()) + 1) + group[row]
        for digit in [*range(0, width - 8, 8), width - 8]:
            value = digits[row, place + digit]
            order = np.lexsort((value, bucket))
            place, row, value, bucket = place[order], row[order], value[order], bucket[order]
            new = np.concatenate(([True], (bucket[1:] != bucket[:-1]) | (value[1:] != value[:-1]), [True]))
            bucket, alone = np.cumsum(new[:-1]), new[:-1] & new[1:]
            place, row, bucket = place[~alone], row[~alone], bucket[~alone]
            if not len(row):
                break
        if len(row):
            later = np.concatenate(([False], bucket[1:] == bucket[:-1]))
            np.minimum.at(low, row[later], place[later])
            np.maximum.at(high, row[later], place[later] + width)
    return np.where(high > 0, low, 0), high


def _sort_edges(width: int):
    reach = width - GRAM

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for gram, doc, place, size, data in whole_groups(batches, 1, SUFFIXES // width):
            rows = np.frombuffer(b"".join(data), np.uint8).reshape(len(data), -1)
            number = np.cumsum(np.concatenate(([0], gram[1:] != gram[:-1])))
            first, last = np.maximum(reach - place, 0), np.minimum(size - place + reach, reach + width)
            low, high = repeated_windows(number, rows, first, last, width)
            found, shift = high > 0, place - reach
            yield pa.RecordBatch.from_arrays([pa.array(x[found]) for x in (doc, (low + shift).astype(np.int32), (high + shift).astype(np.int32))], ["doc_id", "first", "last"])

    return sort


def _texts(docs: DataFrame) -> DataFrame:
    """doc_id and text of documents with an id; joins by id over this same table share one shuffle of the texts."""
    return docs.select("doc_id", whole_text().alias("text")).where("doc_id is not null")


def _one_text_each(docs: DataFrame) -> tuple[DataFrame, DataFrame | None, DataFrame]:
    """One row for each doc_id, how many rows equal it where ids repeat, and the rows that stay out of the search."""
    rows = docs.select("doc_id", whole_text().alias("text"))
    unnamed, again = rows.where("doc_id is null"), repeated_ids(rows)
    if again.isEmpty():
        return rows, None, unnamed
    side = small_side(again)
    same = saved(rows.join(side, "doc_id", "left_semi").groupBy("doc_id", "text").agg(F.count("*").alias("times")))
    first = same.groupBy("doc_id").agg(F.min("text").alias("text"))
    differ = same.join(first, ["doc_id", "text"], "left_anti")
    differ = differ.withColumn("times", F.explode(F.sequence(F.lit(1), "times"))).select("doc_id", "text")
    copies = saved(same.join(first, ["doc_id", "text"], "left_semi").select("doc_id", "times"))
    return rows.join(side, "doc_id", "left_anti").unionByName(first), copies, unnamed.unionByName(differ)


def _with_bytes(edges: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """gram, doc_id and place of anchors, with the size of their text and the bytes in reach of them."""
    reach = width - GRAM

    @F.arrow_udf("array<binary>")
    def surroundings(texts: pa.Array, places: pa.Array) -> pa.Array:
        out = []
        for text, row in zip(texts.cast(pa.binary()).to_pylist(), places.to_pylist()):
            text = bytes(reach) + text + bytes(width)
            out.append([text[p : p + reach + width] for p in row])
        return pa.array(out, pa.list_(pa.binary()))

    edges = edges.groupBy("doc_id").agg(F.collect_list(F.struct("place", "gram")).alias("edges"))
    edges = texts.join(edges.hint("shuffle_hash"), "doc_id")
    edges = edges.select("doc_id", F.octet_length("text").alias("size"), "edges", surroundings("text", F.col("edges.place")).alias("data"))
    edges = edges.select("doc_id", "size", F.explode(F.arrays_zip("edges", "data")).alias("e"))
    return edges.select(F.col("e.edges.gram"), "doc_id", F.col("e.edges.place"), "size", F.col("e.data"))


def _repeats_by_window(edges: DataFrame, width: int) -> DataFrame:
    """(doc_id, first, last) of each window around an edge that also starts earlier around another."""
    reach = width - GRAM
    begin = F.explode(F.sequence(F.greatest(F.lit(0), F.col("place") - reach), F.least("place", F.col("size") - width)))
    windows = edges.select("doc_id", "place", "data", begin.alias("first"))
    window = F.substring("data", F.col("first") - F.col("place") + reach + 1, F.lit(width))
    windows = windows.select("doc_id", "first", F.xxhash64(window).alias("one"), F.xxhash64(F.lit("two"), window).alias("two"))
    earliest = windows.groupBy("one", "two").agg(F.min(F.struct("doc_id", "first")).alias("earliest"), F.count("*").alias("n")).where("n > 1")
    later = windows.join(earliest, ["one", "two"]).where(F.struct("doc_id", "first") > F.col("earliest"))
    return later.select("doc_id", "first", (F.col("first") + width).alias("last"))


def repeated_runs(docs: DataFrame, width: int = 100, group: int = GROUP) -> DataFrame:
    """(doc_id, first, last): bytes of texts covered by a string of width bytes that starts earlier.

    Earlier is in a document of smaller doc_id, or before it in the same one.
    Runs of a document may overlap. No string spans two documents. Both ways to
    compare edges, of up to `group` for a gram and of more, find the same runs.
    """
    texts = _texts(docs)
    anchors = texts.mapInArrow(_find_anchors(width), COLUMNS)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, 2, BLOCK // 4):
            yield _settled(np.stack([x.astype(np.int64) for x in rows]), True)

    order = ["gram", "around", "doc_id", "place"]
    rows = saved(anchors.repartitionByRange("gram", "around").sortWithinPartitions(*order).mapInArrow(settle, COLUMNS))
    runs, edges = rows.where("place < 0").select("doc_id", "first", "last"), rows.where("place >= 0")
    frequent = saved(edges.groupBy("gram").count().where(F.col("count") > group).select("gram"))
    if not frequent.isEmpty():
        side = small_side(frequent)
        runs = runs.unionByName(_repeats_by_window(saved(_with_bytes(edges.join(side, "gram", "left_semi"), texts, width)), width))
        edges = edges.join(side, "gram", "left_anti")
    edges = _with_bytes(edges, texts, width).repartition("gram").sortWithinPartitions("gram", "doc_id", "place")
    return runs.unionByName(edges.mapInArrow(_sort_edges(width), "doc_id bigint, first int, last int"))


def without_repeats(docs: DataFrame, width: int = 100, group: int = GROUP) -> DataFrame:
    """What is left of each text once repeated passages are cut out.

    Returns doc_id, n_bytes, n_removed, n_spans (runs cut out) and kept (the
    bytes left, which may be cut inside a character) for each row of docs. A byte
    goes if a string of width bytes over it also starts earlier; what counts is
    the texts as given. Null counts as empty, and texts shorter than width stay
    whole, as do those without a doc_id. Rows that repeat a doc_id and its text are one document, and all get
    its result; where texts differ, the first in byte order is the document, and the others stay whole.
    Other columns are ignored; an empty table gives an empty result.
    """
    docs, copies, others = _one_text_each(docs)
    runs = repeated_runs(docs, width, group).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("runs"))

    @F.arrow_udf("struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept:binary>")
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        out = []
        for text, row in zip(texts.cast(pa.binary()).to_pylist(), runs.to_pylist()):
            spans = np.array([(r["first"], r["last"]) for r in row or []], np.int64).reshape(-1, 2)
            _, first, last = _merged(np.zeros(len(spans), np.int64), *spans.T)
            kept = b"".join(text[a:b] for a, b in zip([0, *last.tolist()], [*first.tolist(), len(text)]))
            out.append((len(text), len(text) - len(kept), len(first), kept))
        names = ["n_bytes", "n_removed", "n_spans", "kept"]
        kinds = [pa.int64()] * 3 + [pa.binary()]
        return pa.StructArray.from_arrays([pa.array([r[i] for r in out], k) for i, k in enumerate(kinds)], names)

    found = _texts(docs).join(runs.hint("shuffle_hash"), "doc_id", "left")
    if copies is None:
        return found.unionByName(others, allowMissingColumns=True).select("doc_id", cut("text", "runs").alias("left")).select("doc_id", "left.*")
    found = found.join(small_side(copies), "doc_id", "left").unionByName(others, allowMissingColumns=True)
    times = F.explode(F.sequence(F.lit(1), F.coalesce("times", F.lit(1))))
    return found.select("doc_id", cut("text", "runs").alias("left"), times.alias("time")).select("doc_id", "left.*")
