"""Source targets against repeated resharing, and what the mix takes of each document."""

import re
from collections import defaultdict

import pytest
from rows import odd_texts, prose, table

from logpulse.llm import mixing
from logpulse.llm.mixing import mix_sources, mixed_documents


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    """Shares by weight; what is above a source's limit is shared again until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, left = {}, float(sum(sizes.values()))
    while True:
        free = [s for s in order if s not in full]
        share = {s: (left - sum(full.values())) * weight[s] / sum(weight[x] for x in free) for s in free}
        above = [s for s in free if share[s] > most * sizes[s]]
        if not above:
            return full | share
        full |= {s: float(most * sizes[s]) for s in above}


def test_sources_get_their_targets(spark):
    texts = odd_texts() + [prose(i, 300) for i in range(300)]
    docs = table(spark, texts)
    rows = {r.doc_id: r for r in mix_sources(docs).collect()}
    assert len(rows) == len(texts)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows.values():
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or ""))
        assert 0 <= r.taken <= 3 * r["size"]
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
    for source, target in plain_targets(sizes).items():
        row = next(r for r in rows.values() if r.source == source)
        assert row.source_size == sizes[source] and row.target == pytest.approx(target)
        assert taken[source] == pytest.approx(target, rel=0.01, abs=30)
    again = {r.doc_id: r for r in mix_sources(docs.repartition(3)).collect()}
    assert again == rows


def test_documents_stand_in_the_mix_as_often_as_taken(spark):
    docs = table(spark, odd_texts())
    rows = {r.doc_id: r for r in mix_sources(docs).collect()}
    times = defaultdict(int)
    mixed = mixed_documents(docs)
    for r in mixed.collect():
        times[r.doc_id] += 1
    assert mixed.columns == docs.columns
    assert all(abs(times[i] - r.taken / max(1, r["size"])) <= 0.5 for i, r in rows.items())


def test_tables_without_rows_or_words(spark):
    assert mix_sources(table(spark, [])).count() == 0
    assert [r.taken for r in mix_sources(table(spark, ["", None, " "])).collect()] == [0, 0, 0]


def test_small_sources_get_their_targets_from_large_slots(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SLOTS", 8)
    texts = [("large", 20_000), *((f"small{i}", 20 + i) for i in range(6))]
    docs = spark.createDataFrame([(i, prose(i, n), s) for i, (s, n) in enumerate(texts)], "doc_id bigint, text string, source string")
    assert all(r.taken == round(r.target) > 0 for r in mix_sources(docs).collect())


def test_long_documents_do_not_displace_those_that_fit(spark):
    sizes = [12_000] + [5_000] * 5 + [50 + 37 * i % 800 for i in range(40)]
    docs = spark.createDataFrame([(i, prose(i, n), "b" if i else "a") for i, n in enumerate(sizes)], "doc_id bigint, text string, source string")
    rows = [r for r in mix_sources(docs, weights=(9, 1)).collect() if r.source == "b"]
    left = round(rows[0].target) - sum(r.taken for r in rows if r.taken == r["size"])
    assert 0 <= left < min(r["size"] for r in rows if r.taken < r["size"])
    mixed = {r.doc_id for r in mixed_documents(docs, weights=(9, 1)).collect()}
    assert mixed >= {r.doc_id for r in rows if r.taken == r["size"]} and len(mixed) > 2


def test_nothing_is_taken_without_a_slot(spark, monkeypatch):
    docs = table(spark, [prose(i, 100) for i in range(50)])
    real = mixing.slot_schedule
    monkeypatch.setattr(mixing, "slot_schedule", lambda *args: real(*args).where("false"))
    assert {(r.taken, r.slot) for r in mix_sources(docs).collect()} == {(0, None)}
    monkeypatch.setattr(mixing, "slot_schedule", lambda *args: real(*args).where("turn < 3"))
    assert 0 < sum(r.taken for r in mix_sources(docs).collect()) <= 5 * 3 * max(1, 5_000 // mixing.SLOTS)


def test_any_stretch_of_slots_holds_the_sources_in_proportion(spark):
    targets = [5_000.0, 2_000.4, 999.6, 1_990.0, 10.0]
    sources = spark.createDataFrame(list(enumerate(targets, 1)), "number int, target double")
    rows = sorted(mixing.slot_schedule(sources, 10_000, 1).collect())
    assert len({r.slot for r in rows}) == len(rows)
    for number, target in enumerate(targets, 1):
        own = [r for r in rows if r.number == number]
        assert sorted(r.turn for r in own) == list(range(round(target)))
        for start in range(0, 9_000, 500):
            assert abs(sum(start <= r.slot < start + 1_000 for r in own) - target / 10) < 8


def test_mixed_documents_stand_in_the_order_of_their_slots(spark):
    columns = "doc_id bigint, text string, source string, _times int, slot string, slots int"
    docs = spark.createDataFrame([(i, prose(i, 20 + i % 50), f"s{i % 3}", 1, "x", 2) for i in range(200)] + [(None, "no id", None, 1, "x", 2)] * 2, columns)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    ids = [r.doc_id for r in mixed.collect()]
    assert ids[-2:] == [None, None] and None not in ids[:-2]
    slots = {r.doc_id: r.slot for r in mix_sources(docs).collect()}
    first = list(dict.fromkeys(ids[:-2]))
    assert first == sorted(first, key=lambda i: slots[i]) and len(first) > 100
