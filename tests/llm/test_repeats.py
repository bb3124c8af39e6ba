"""Repeated passages against a direct search for every window."""

import random

import numpy as np
from rows import odd_texts, prose, table

from logpulse.llm.repeats import repeated_windows, without_repeats


def plain_left(texts, width=100):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - width + 1):
            if (window := data[i : i + width]) in seen:
                gone[i : i + width] = True
            seen.add(window)
        edges = np.flatnonzero(np.diff(np.concatenate(([0], gone.view(np.int8), [0]))))
        out.append((len(data), int(gone.sum()), len(edges) // 2, np.frombuffer(data, np.uint8)[~gone].tobytes()))
    return out


def passages():
    """Made-up texts that share passages of all lengths around the limit, inside and at their ends."""
    pick = random.Random(9)
    shared = [prose(i, 60) for i in range(1000, 1008)]
    texts = []
    for i in range(120):
        parts = [prose(2000 + i, pick.randrange(1, 40))]
        for _ in range(pick.randrange(4)):
            text, size = pick.choice(shared), pick.choice([60, 98, 99, 100, 101, 102, 140, 300])
            start = pick.randrange(0, 60)
            parts += [text[start : start + size], prose(pick.randrange(10**6), pick.randrange(0, 12))]
        texts.append("".join(parts))
    return texts


def found(spark, texts, **limits):
    rows = without_repeats(table(spark, texts).repartition(6), **limits).collect()
    rows = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows}
    return [rows[i] for i in range(len(texts))]


def test_cuts_equal_those_of_every_window(spark):
    texts = passages() + odd_texts() + ["ab" * 300, "x" * 99, "x" * 100, "é" * 80, "\x00" * 150, "\x00" * 90]
    assert found(spark, texts) == plain_left(texts)


def test_edges_of_frequent_grams_give_the_same_cuts(spark):
    line = prose(5, 12)
    shared = [prose(i, 9) + line[:size] + prose(-i, 9) for i, size in enumerate([60, 90, 99, 100, 104] * 12)]
    texts = shared + passages() + odd_texts()
    for group in (0, 20):
        assert found(spark, texts, group=group) == plain_left(texts)


def test_long_texts_are_taken_in_pieces(spark):
    base = prose(77, 25_000)
    texts = [base, prose(78, 500) + base[120_000:150_000] + "end" + base[:131_072], base[131_000:131_150]]
    assert found(spark, texts) == plain_left(texts)


def test_texts_without_an_id_stay_whole(spark):
    rows = [(None, "ab" * 90), (None, "ab" * 90), (1, "ab" * 90), (2, "ab" * 90)]
    left = without_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in left) == [(0, 0), (0, 0), (1, 178), (2, 180)]


def test_repeated_rows_are_one_document(spark):
    text, other = prose(1, 60), prose(2, 60)
    rows = [(1, text)] * 3 + [(2, other), (2, other), (2, "~" + other), (3, text + other), (4, "short")]
    left = without_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.n_bytes - r.n_removed) for r in left) == sorted([(1, len(text))] * 3 + [(2, len(other))] * 2 + [(2, len(other) + 1), (3, 0), (4, 5)])


def test_empty_table(spark):
    assert without_repeats(table(spark, [])).count() == 0


def test_windows_repeat_only_within_their_group():
    data = np.tile(np.arange(120, dtype=np.uint8), (3, 1))
    first, last = np.zeros(3, int), np.array([120, 110, 120])
    low, high = repeated_windows(np.array([0, 0, 1]), data, first, last, 100)
    assert (low.tolist(), high.tolist()) == ([0, 0, 0], [0, 110, 0])
