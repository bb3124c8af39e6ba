"""Near-duplicate documents by SimHash, found through a Gray-order hierarchical index.

A document's fingerprint has a bit set where more than half of its shingles'
hashes have it set. Two fingerprints that differ in at most d of 64 bits agree
in at least two of any d + 2 blocks of bits. Each such pair of blocks is an
upper node of the index: a mask with the bit pattern its members share. Under
a node, fingerprints are sorted by Gray rank, so that neighbours share most
bits; runs of neighbours form nodes that keep only the bits all members share.
Two nodes whose shared bits already differ in more than d places are dropped
with everything below them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.llm.common import one_row_each, only_ids, saved, whole_groups, whole_text
from logpulse.llm.components import connected_roots

#: Fingerprints searched together in a task, unless one node alone has more.
BATCH = 200_000
#: Pairs of nodes compared at once.
FRONT = 500_000
#: Children of an index node.
FAN = 4


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """The SimHash of a UTF-8 text's word shingles, as a signed 64-bit number.

    A-Z count as a-z. A text of fewer words is one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    width = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - width + 1].tolist()
    ends = ends[width - 1 :].tolist()
    counts = np.zeros(64, np.int64)
    for at in range(0, len(starts), 1 << 16):
        part = slice(at, at + (1 << 16))
        hashes = b"".join([xxhash.xxh64_digest(joined[a:b], 42) for a, b in zip(starts[part], ends[part])])
        counts += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(starts)).tobytes(), "big", signed=True)


def fingerprints(text: Column, shingle_words: int = 4) -> Column:
    """Column of fingerprints of whole texts; null counts as empty."""

    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(x.as_buffer().to_pybytes(), shingle_words) for x in texts.cast(pa.binary())], pa.int64())

    return prints(F.coalesce(text, F.lit("")))


def _gray_rank(value: Column) -> Column:
    for shift in (1, 2, 4, 8, 16, 32):
        value = value.bitwiseXOR(F.shiftrightunsigned(value, shift))
    return value


def _node_masks(max_bits: int) -> list[int]:
    """Masks, as signed numbers, of every two of max_bits + 2 blocks of the 64 bits."""
    edges = [round(64 * i / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [x - (1 << 64) if (x := a | b) >> 63 else x for a, b in combinations(blocks, 2)]


def _joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """root after joining the trees of each a[i] and b[i]."""
    while len(a):
        a, b = root[a], root[b]
        a, b = np.maximum(a, b)[a != b], np.minimum(a, b)[a != b]
        np.minimum.at(root, a, b)
        while (root != (up := root[root])).any():
            root = up
    return root


def _shared_roots(root: np.ndarray, levels: int) -> list[np.ndarray]:
    """For each node of every level the root that all its members have, or -1 if they have several."""
    found = [root]
    for _ in range(levels - 1):
        x = np.concatenate((found[-1], np.repeat(found[-1][-1:], -len(found[-1]) % FAN))).reshape(-1, FAN)
        found.append(np.where((x == x[:, :1]).all(axis=1), x[:, 0], -1))
    return found


def close_groups(node: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint the first one it is linked with, directly or through others of its node.

    node: numbers of upper nodes in ascending order; prints: unsigned, by Gray rank in each node.
    Nodes whose members are all linked with each other already aren't compared,
    so that a large group costs little more than a search for each of its members.
    """
    levels = [(np.full(len(prints), ~np.uint64(0)), prints, node, node)]
    while len(levels[-1][0]) > 1:
        shared, bits, low, high = (np.concatenate((x, np.repeat(x[-1:], -len(x) % FAN))).reshape(-1, FAN) for x in levels[-1])
        same = np.bitwise_and.reduce(shared, axis=1) & ~np.bitwise_or.reduce(bits ^ bits[:, :1], axis=1)
        levels.append((same, bits[:, 0] & same, low[:, 0], high[:, -1]))
    root = np.arange(len(prints))
    one, two = (x.ravel() for x in np.divmod(np.arange(FAN * FAN), FAN))
    stack = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    joined = _shared_roots(root, len(levels))
    while stack:
        level, a, b = stack.pop()
        apart = (joined[level][a] != joined[level][b]) | (joined[level][a] < 0)
        a, b = a[apart], b[apart]
        shared, bits, low, high = levels[level]
        near = (low[a] <= high[b]) & (low[b] <= high[a])
        a, b = a[near], b[near]
        near = np.bitwise_count((bits[a] ^ bits[b]) & shared[a] & shared[b]) <= max_bits
        a, b = a[near], b[near]
        if not level:
            if len(a):
                root = _joined(root, a, b)
                joined = _shared_roots(root, len(levels))
            continue
        size = len(levels[level - 1][0])
        # The first part comes on top: it links the first members with all others.
        for at in reversed(range(0, len(a), FRONT // (FAN * FAN))):
            part = slice(at, at + FRONT // (FAN * FAN))
            x, y = (a[part, None] * FAN + one).ravel(), (b[part, None] * FAN + two).ravel()
            good = (x <= y if level > 1 else x < y) & (y < size)
            stack.append((level - 1, x[good], y[good]))
    return root


def _links(max_bits: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for mask, pattern, prints, ids in whole_groups(batches, 2, BATCH):
            new = np.concatenate(([False], (mask[1:] != mask[:-1]) | (pattern[1:] != pattern[:-1])))
            root = close_groups(np.cumsum(new), prints.view(np.uint64), max_bits)
            linked = root != np.arange(len(root))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["a", "b"])

    return search


def similar_fingerprints(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """(a, b): ids of linked fingerprints, enough of them to connect each group.

    prints: distinct fingerprints with an id (bigint columns print, id). Each
    node of the index reports a tree over each of its groups, not all pairs.
    """
    masks = _node_masks(max_bits)
    nodes = prints.select(
        F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(m)) for m in masks])).alias("mask", "pattern"), "print", "id"
    )
    nodes = nodes.repartition("mask", "pattern").sortWithinPartitions("mask", "pattern", _gray_rank(F.col("print")))
    return nodes.mapInArrow(_links(max_bits), "a bigint, b bigint")


def simhash_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Each document's fingerprint and the group of near-duplicates it belongs to.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id reachable over links of at most max_bits differing bits. Null and
    empty texts share fingerprint zero and so one group. Rows that repeat a
    doc_id count as one document. Documents without a doc_id link no others; they
    are in the group of those with the same fingerprint, or in none (null). Other
    columns of docs are ignored; an empty table gives an empty result.
    """
    own = saved(docs.select("doc_id", fingerprints(whole_text(), shingle_words).alias("print")))
    # Equal fingerprints are one node of the graph, named by its smallest document.
    distinct = saved(own.groupBy("print").agg(F.min("doc_id").alias("id")))
    roots = connected_roots(similar_fingerprints(distinct.where("id is not null"), max_bits))
    groups = distinct.join(roots, distinct.id == roots.node, "left").select("print", F.coalesce("root", "id").alias("component_id"))
    return own.join(groups, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """docs with one document, that of the smallest doc_id, of each group of near-duplicates.

    Of rows that repeat a doc_id one stays; documents without one all stay.
    """
    groups = simhash_groups(docs, shingle_words, max_bits)
    return only_ids(one_row_each(docs), groups.where("doc_id = component_id")).unionByName(docs.where("doc_id is null"))
