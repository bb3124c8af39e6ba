"""Splitting, routing and validation on hand-made messages, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest

from logpulse.operators import lines as L
from logpulse.operators import records as R
from logpulse.operators.counts import action_counts
from logpulse.schemas import ENVELOPE

T0 = dt.datetime(2025, 11, 11, 0, 0, 0, tzinfo=dt.timezone.utc)


def messages(spark, values):
    rows = [("t", 0, i, T0, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE)


SPLIT_CASES = [
    ("hello\nworld", ["hello", "world"]),
    ("\t hello\r\n", ["hello"]),
    ("hello\r\nworld\r\n", ["hello\r", "world"]),
    ("hello\n  world", ["hello", "  world"]),
    ("abcd\n\nabcde", ["abcd", "", "abcde"]),
    ("", [""]),
    (None, []),
    ("\x00\x01 x \x1f", ["x"]),
]


def test_split_lines_follows_java_trim_and_split(spark):
    got = L.split_lines(messages(spark, [v for v, _ in SPLIT_CASES])).collect()
    by_message = {}
    for r in got:
        by_message.setdefault(r.src_offset, []).append((r.line_no, r.line))
    for i, (_, expected) in enumerate(SPLIT_CASES):
        assert [line for _, line in sorted(by_message.get(i, []))] == expected


def test_short_lines_are_dropped_but_numbering_keeps_gaps(spark):
    kept = L.drop_short_lines(L.split_lines(messages(spark, ["abcd\n\nabcde"]))).collect()
    assert [(r.line_no, r.line) for r in kept] == [(2, "abcde")]


OUTCOME_CASES = [
    ("用户ID:1,i:2,c:3,m:4,b:5,x:1111,a:2", "valid"),
    ("用户ID:1|i:2|c:3|m:4|b:5|x:1111|a:0", "valid"),
    ("用户ID:1,i:2,c:3,m:4,b:5,x:1111,a:3,:|", "valid"),
    ("用户ID:1,i:2,c:3,m:007,b:9999999999999999999999999,x:1,a:1", "valid"),
    ("用户ID:1,i:2,i:3,m:4,b:5,x:1111,a:2", "valid"),
    ("用户ID:1,:2,c:3,m:4,b:5,x:1111,a:2", "valid"),
    ("用户ID:1,i:2,m:4,b:5,x:1111,a:2", "arity"),
    ("用户ID:1,i:2,c:3,m:4,b:5,x:1111,y:6,a:2", "arity"),
    ("用户ID:", "arity"),
    ("用户ID:1,i:2,c:3,m:4,b:5,x:1111,a:4", "action"),
    ("用户ID:1,i:2,c:3,m:4,b:5,x:1111,a:12", "action"),
    ("用户ID:1,i:2,c:3,m:4,b:5,x:1111,a:2\r", "action"),
    ("用户ID:1,i:2,c:3,m:4,b:5,x:1111,a:2 ", "action"),
    ("用户ID:1,i:2,c:3,m:4,b:5,x:1111,a:２", "action"),
    ("用户ID:1,i:2,c:3,m:4,b:,x:1111,a:2", "numeric"),
    ("用户ID:1,i:2,c:3,m:-4,b:5,x:1111,a:2", "numeric"),
    ("用户ID:1,i:2,c:3,m:4,b:5.0,x:1111,a:2", "numeric"),
    ("用户ID:１,i:2,c:3,m:4,b:5,x:1111,a:2", "numeric"),
    ("用户ID:1,i:2,c:3,m:٣,b:5,x:1111,a:2", "numeric"),
    ("用户ID:1,i:2,c:3,m: 12,b:5,x:1111,a:2", "numeric"),
    ("商家ID:4,status:1", "merchant"),
    ("错误ID:9,code:500", "error"),
    (" 用户ID:1,i:2,c:3,m:4,b:5,x:1111,a:2", "unknown"),
    ("用户ID：1,i:2,c:3,m:4,b:5,x:1111,a:2", "unknown"),
    ("ping", "short"),
    ("ok", "short"),
]


def outcome_lines(spark):
    """Each case as the middle line of its message, so trimming the message leaves it whole."""
    lines = L.split_lines(messages(spark, ["ping\n" + v + "\nping" for v, _ in OUTCOME_CASES]))
    return lines.where("line_no = 1")


def test_every_outcome_is_named_in_check_order(spark):
    got = {r.src_offset: r.outcome for r in R.line_outcomes(outcome_lines(spark)).collect()}
    assert [got[i] for i in range(len(OUTCOME_CASES))] == [o for _, o in OUTCOME_CASES]


def test_pattern_path_and_token_path_agree(spark):
    lines = outcome_lines(spark)
    by_pattern = {r.src_offset for r in R.valid_user_lines(lines).collect()}
    by_tokens = {r.src_offset for r in R.line_outcomes(lines).where("outcome = 'valid'").collect()}
    assert by_pattern == by_tokens


def test_tokenize_keeps_inner_empties_and_drops_trailing_delimiters(spark):
    user = L.route_user(L.split_lines(messages(spark, ["用户ID:1,i:2|c:,a:3,:|"])))
    assert R.tokenize(user).first().tokens == ["用户ID", "1", "i", "2", "c", "", "a", "3"]


def test_filters_work_on_any_token_count(spark):
    user = L.route_user(L.split_lines(messages(spark, [
        "用户ID:1,a:2",          # 4 tokens, digits at 1, last is an action code
        "用户ID:x,a:2",          # non-digit at 1
        "用户ID:1,i:2,c:3,a:9",  # bad action
    ])))
    tokens = R.tokenize(user)
    assert {r.src_offset for r in R.filter_numeric_fields(tokens).collect()} == {0, 2}
    assert {r.src_offset for r in R.filter_action_code(tokens).collect()} == {0, 1}
    assert R.filter_arity(tokens).count() == 0


def test_projection_keeps_ids_as_text(spark):
    lines = L.split_lines(messages(spark, ["用户ID:1,i:2,c:3,m:007,b:9999999999999999999999999,x:1,a:1"]))
    row = R.project_user_actions(lines).first()
    assert (row.merchant_id, row.brand_id, row.action_type) == ("007", "9999999999999999999999999", "1")


def test_label_map_keeps_the_last_repeated_label(spark):
    lines = L.split_lines(messages(spark, ["用户ID:1,i:2,i:3,m:4,b:5,:6,a:2"]))
    fields = R.label_value_map(lines).first().fields
    assert fields == {"用户ID": "1", "i": "3", "m": "4", "b": "5", "": "6", "a": "2"}


def test_row_key_is_millis_then_source_position(spark):
    ts = dt.datetime(2025, 11, 11, 0, 0, 0, 123000, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([("shop-logs", 7, 1500, ts, "用户ID:1,i:2,c:3,m:4,b:5,x:6,a:2")], ENVELOPE)
    row = R.with_row_key(L.route_user(L.split_lines(df))).first()
    assert row.row_key == "1762819200123-shop-logs-7-1500-0"


def test_invalid_lines_carry_their_reason(spark):
    lines = outcome_lines(spark)
    reasons = {r.src_offset: r.reason for r in R.invalid_user_lines(lines).collect()}
    expected = {i: o for i, (_, o) in enumerate(OUTCOME_CASES) if o in R.INVALID_REASONS}
    assert reasons == expected


@pytest.mark.parametrize("route,prefix", [("user", "用户ID:"), ("merchant", "商家ID:"), ("error", "错误ID:")])
def test_routes_select_exact_prefixes(spark, route, prefix):
    lines = outcome_lines(spark)
    selected = L.select_route(lines, route).collect()
    assert selected and all(r.line.startswith(prefix) for r in selected)
    assert "route" not in L.select_route(L.tag_route(lines), route).columns


def test_a_message_redelivered_many_times_counts_once(spark):
    from logpulse.operators.counts import merchant_action_counts
    from logpulse.plans.jobs import user_actions_of
    hot = [("t", 0, 1, T0, "用户ID:1,i:2,c:3,m:4001,b:88,x:1111,a:2")] * 500
    other = [("t", 0, 2 + i, T0, "用户ID:1,i:2,c:3,m:7,b:5,x:1111,a:0") for i in range(20)]
    df = spark.createDataFrame(hot + other, ENVELOPE).repartition(8)
    got = {r.merchant_id: (r.click, r.buy) for r in merchant_action_counts(user_actions_of(df)).collect()}
    assert got == {"4001": (0, 1), "7": (20, 0)}


def test_action_position_and_counter_names_can_be_set(spark):
    line = "用户ID:1,i:2,c:3,m:9,b:5,x:1,a:2"
    lines = spark.createDataFrame([("t", 0, 1, 0, None, line)],
                                  "src_topic string, src_partition int, src_offset long, line_no int, ts timestamp, line string")
    actions = R.project_user_actions(lines, action_index=11)
    names = {"0": "click", "1": "buy", "2": "add", "3": "favor"}
    assert action_counts(actions, "merchant_id").first().asDict() == {"merchant_id": "9", "click": 0, "add": 1, "buy": 0, "favor": 0}
    assert action_counts(actions, "merchant_id", names).first().buy == 1


def test_values_of_very_long_lines_are_checked(spark):
    lines = [["l"] + ["1", "l"] * 50_000 + ["free"], ["l"] + ["1", "l"] * 50_000 + ["x", "l", "1"], ["l", "x", "y"], ["l", "x", "y", "1"]]
    tokens = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i int, tokens array<string>")
    checked = R.filter_numeric_fields(tokens)
    assert sorted(r.i for r in checked.select("i").collect()) == [0, 2]
    assert "lambda" not in checked._jdf.queryExecution().executedPlan().toString()


def test_purchases_are_found_without_splitting_lines_into_all_tokens(spark):
    lines = spark.createDataFrame([("t", 0, 0, 0, None, "用户ID:1,i:2|c:3,m:04:b:5,x:6,a:2,|")],
                                  "src_topic string, src_partition int, src_offset long, line_no int, ts timestamp, line string")
    purchases = R.filter_action(R.project_user_actions(lines))
    assert "split(" not in purchases._jdf.queryExecution().optimizedPlan().toString()
    assert tuple(purchases.select(*R.ACTION_FIELDS).first()) == ("1", "2", "3", "04", "5", "6", "2")


def test_actions_of_one_code_are_found_by_the_end_of_their_lines(spark):
    start = "用户ID:1,i:2,c:3,m:9,b:5,x:1111,a:"
    lines = [start + end for end in ("2", "2,", "2:|", "1", "12", "2 ", "1,2")] + ["2", None]
    df = spark.createDataFrame([("t", 0, i, 0, None, line) for i, line in enumerate(lines)],
                               "src_topic string, src_partition int, src_offset bigint, line_no int, ts timestamp, line string")
    found = R.user_actions_with(df, "2")
    assert sorted(r.src_offset for r in found.collect()) == [0, 1, 2]
    assert "EndsWith" in found._jdf.queryExecution().optimizedPlan().toString()
