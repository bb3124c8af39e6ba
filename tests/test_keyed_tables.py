"""Tables in buckets of their key: right results, and stored rows that stay where they are."""

from __future__ import annotations

import re

from compare import rows_of_spark
from logpulse.operators.counts import merge_counts
from logpulse.schemas import CELL, counter_schema
from logpulse.session import new_table_name
from logpulse.sinks.keyed import absent_rows, append_absent_rows, create_keyed_table, merged_with_keyed_counts


def exchanges_above(df, table: str) -> int:
    """Exchanges between the scan of a table and the join above it."""
    plan = df._jdf.queryExecution().executedPlan().toString().splitlines()
    at = next(i for i, line in enumerate(plan) if "Scan parquet" in line and table in line)
    depth, found = len(re.match(r"[\s:+\-|]*", plan[at])[0]), 0
    for line in reversed(plan[:at]):
        level = len(re.match(r"[\s:+\-|]*", line)[0])
        if level < depth:
            depth = level
            if "Join" in line:
                return found
            found += "Exchange" in line
    raise AssertionError("no join")


def test_only_absent_keys_are_appended(spark):
    name = new_table_name("cells")
    create_keyed_table(spark.createDataFrame([(f"k{i}", "info", "value", "old") for i in range(50)], CELL), name, "row_key")
    new = spark.createDataFrame([(f"k{i}", "info", "value", "new") for i in range(40, 70)], CELL)
    for _ in range(2):
        append_absent_rows(new, name, "row_key")
    found = {r.row_key: r.value for r in spark.table(name).collect()}
    assert spark.table(name).count() == 70 and found == {f"k{i}": "old" if i < 50 else "new" for i in range(70)}
    assert exchanges_above(absent_rows(new, name, "row_key"), name) == 0


def test_merged_counters_equal_those_of_plain_tables(spark):
    schema = counter_schema("merchant_id")
    stored = spark.createDataFrame([(str(i), i, 1, None if i % 5 == 0 else 2, 0) for i in range(30)], schema)
    delta = spark.createDataFrame([(str(i), 1, 2, 3, 4) for i in range(20, 45)] + [("007", 1, 0, 0, 0)], schema)
    name = new_table_name("counts")
    create_keyed_table(stored, name, "merchant_id")
    merged = merged_with_keyed_counts(delta, name, "merchant_id")
    assert exchanges_above(merged, name) == 0
    plain = new_table_name("plain")
    stored.write.saveAsTable(plain)
    assert exchanges_above(spark.table(plain).hint("merge").join(delta, "merchant_id", "full_outer"), plain) == 1
    assert rows_of_spark(merged) == rows_of_spark(merge_counts(stored, delta, "merchant_id"))


def test_copies_are_appended_once(spark):
    name = new_table_name("cells")
    create_keyed_table(spark.createDataFrame([("k0", "info", "value", "old")], CELL), name, "row_key")
    append_absent_rows(spark.createDataFrame([(f"k{i % 3}", "info", "value", "new") for i in range(9)], CELL), name, "row_key")
    assert sorted((r.row_key, r.value) for r in spark.table(name).collect()) == [("k0", "old"), ("k1", "new"), ("k2", "new")]
