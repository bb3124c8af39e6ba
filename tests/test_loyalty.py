"""Repeat buyers on made-up customers: some come back every two days, the others buy once."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from logpulse.operators.loyalty import repeat_buyers
from logpulse.session import shared_root

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
SCHEMA = "merchant_id string, user_id string, ts timestamp, action_type string"


def made_up_actions():
    pick, rows = random.Random(3), []
    for user in range(240):
        merchant, first = str(user % 7), pick.randrange(8)
        days = range(first, 16, 2) if user % 3 == 0 else [first]
        for day in days:
            rows.append((merchant, f"u{user}", START + dt.timedelta(days=day, hours=pick.randrange(24)), "2"))
        rows.append((str(pick.randrange(7)), f"u{user}", START + dt.timedelta(days=pick.randrange(16)), pick.choice("013")))
    return rows + [("0", "last", START + dt.timedelta(days=15, hours=23), "0")]


@pytest.fixture(scope="module")
def scored(spark):
    shared_root(spark)
    return {(r.merchant_id, r.user_id): r for r in repeat_buyers(spark.createDataFrame(made_up_actions(), SCHEMA)).collect()}


def test_earlier_buyers_stand_beside_what_they_did_later(scored):
    since = START + dt.timedelta(days=12)
    bought = [(m, u, ts >= since) for m, u, ts, action in made_up_actions() if action == "2"]
    later = {(m, u) for m, u, after in bought if after}
    assert {key: r.returned for key, r in scored.items()} == {(m, u): (m, u) in later for m, u, after in bought if not after}


def test_those_who_return_have_the_higher_chances(scored):
    chances = [[r.probability for r in scored.values() if r.returned is kind] for kind in (True, False)]
    better = sum((a > b) + (a == b) / 2 for a in chances[0] for b in chances[1])
    assert better > 0.9 * len(chances[0]) * len(chances[1])


def test_later_actions_do_not_change_a_chance(spark, scored):
    since = START + dt.timedelta(days=12)
    fewer = [r for r in made_up_actions() if r[2] < since or r[1] == "last"]
    rows = repeat_buyers(spark.createDataFrame(fewer, SCHEMA)).collect()
    assert len(rows) == len(scored) and not any(r.returned for r in rows)
    assert all(r.probability == pytest.approx(scored[r.merchant_id, r.user_id].probability, abs=1e-5) for r in rows)


def test_without_examples_everyone_gets_a_chance(spark):
    shared_root(spark)
    assert repeat_buyers(spark.createDataFrame([], SCHEMA)).count() == 0
    two = [("1", "a", START, "2"), ("1", "a", START + dt.timedelta(days=4), "2")]
    assert [tuple(r) for r in repeat_buyers(spark.createDataFrame(two, SCHEMA)).collect()] == [("1", "a", True, 0.0)]
