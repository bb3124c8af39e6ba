"""The counters' check against the valid lines."""

from __future__ import annotations

from compare import data_dir
from logpulse.operators import counts
from logpulse.plans.from_tables import counter_reconciliation


def test_the_check_does_not_compute_the_totals_again(spark, monkeypatch):
    checked, check = [], counts.check_reconciliation
    monkeypatch.setattr(counts, "check_reconciliation", lambda totals: checked.append(totals) or check(totals))
    row = counter_reconciliation(spark, data_dir("odd")).first()
    assert row.valid_lines == row.merchant_total == row.brand_total > 0
    assert "Aggregate" not in checked[0]._jdf.queryExecution().executedPlan().toString()
