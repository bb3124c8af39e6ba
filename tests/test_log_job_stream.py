"""The whole job run as a stream leaves the same stores as the batch run."""

from __future__ import annotations
from logpulse.plans.jobs import lines_once
from logpulse.schemas import ENVELOPE, MESSAGE_KEY


def test_a_batch_is_exchanged_once_to_drop_all_copies(spark):
    rows = [("t", 0, n % 40, None, f"first {n % 40}\nsecond") for n in range(60)]
    batch, taken = spark.createDataFrame(rows, ENVELOPE), spark.range(10).selectExpr("'t' AS src_topic", "0 AS src_partition", "id AS src_offset")
    lines = lines_once(batch.join(taken.hint("merge"), MESSAGE_KEY, "left_anti"))
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # the batch and the offsets that were taken
    assert sorted((r.src_offset, r.line_no) for r in lines.collect()) == [(n, line) for n in range(10, 40) for line in (0, 1)]
