"""Vector codes against plain Lloyd rounds in whole Python numbers."""

import math
import random

import numpy as np

from logpulse.llm.codes import compress_vectors, nearest, nearest_again

SCHEMA = "vec_id bigint, embedding array<float>, label int, steps string, entries int"


def expected(rows: list, parts: int, entries: int, rounds: int) -> tuple[dict, list]:
    kept = {i: [math.floor(256 * x) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    width = len(next(iter(kept.values()))) // parts

    def part(vector: list, p: int) -> list:
        return vector[p * width : (p + 1) * width]

    def best(vector: list, book: list) -> tuple:
        return min((sum((a - b) ** 2 for a, b in zip(vector, entry)), i) for i, entry in enumerate(book))

    books = [[part(kept[i], p) for i in sorted(kept)[:entries]] for p in range(parts)]
    for _ in range(rounds):
        for p in range(parts):
            groups: dict = {}
            for v in kept.values():
                groups.setdefault(best(part(v, p), books[p])[1], []).append(part(v, p))
            books[p] = [[sum(c) // len(groups[i]) for c in zip(*groups[i])] if i in groups else e for i, e in enumerate(books[p])]
    found = {i: [best(part(v, p), books[p]) for p in range(parts)] for i, v in kept.items()}
    return {i: (bytes(e for _, e in x), sum(d for d, _ in x)) for i, x in found.items()}, books


def test_codes_match_plain_rounds(spark):
    pick = random.Random(3)
    # Few distinct values, so that distances often tie and some entries go unused.
    rows = [(i, [pick.choice((-0.5, -0.013, 0.0, 0.25, 1.0)) for _ in range(8)]) for i in range(400)]
    rows += [(400, None), (401, [0.1] * 7 + [None]), (402, [float("nan")] + [0.0] * 7), (403, [float("-inf")] + [0.0] * 7), (-5, [0.7] * 8)]
    table = spark.createDataFrame([(i, v, i % 3 or None, "x", 1) for i, v in rows], SCHEMA).repartition(5)
    for rounds in (0, 1, 2, 4):
        found, books = compress_vectors(table, parts=4, entries=16, rounds=rounds)
        codes, expected_books = expected(rows, 4, 16, rounds)
        assert books.tolist() == expected_books
        assert {r.vec_id: (bytes(r.code), r.error) for r in found.collect()} == codes


def test_comparing_moved_entries_only_gives_the_full_result():
    pick = np.random.default_rng(1)
    for _ in range(200):
        part, book = pick.integers(-3, 4, (40, 2)), pick.integers(-3, 4, (9, 2))
        moved = pick.random(9) < pick.random()
        after = np.where(moved[:, None], pick.integers(-3, 4, (9, 2)), book)
        for got, full in zip(nearest_again(part, *nearest(part, book), after, moved), nearest(part, after)):
            assert (got == full).all()


def test_odd_tables_have_a_result(spark):
    empty = spark.createDataFrame([(1, None, 1, "", 1)], SCHEMA)
    found, books = compress_vectors(empty)
    assert found.collect() == [] and books.shape[1] == 0 and found.columns == ["vec_id", "label", "code", "error"]
    # Vectors of unequal length, one without components, huge ones, repeated ids and none at all.
    rows = [(1, [1.0, 2.0, 3.0]), (1, [1.0, 2.0, 3.0]), (2, [1.0]), (None, [5.0, 5.0]), (3, []), (4, [3e38, -3e38])]
    found, books = compress_vectors(spark.createDataFrame([(i, v, None, "", 1) for i, v in rows], SCHEMA), parts=2)
    assert books.shape == (2, 5, 2)
    assert sorted((str(r.vec_id), r.error) for r in found.collect()) == [(i, 0) for i in ("1", "1", "2", "3", "4", "None")]
