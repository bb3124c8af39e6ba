"""Action counters per merchant and per brand, and their all-time merge.

Counting is a hash aggregate with a map-side partial step, so a merchant
holding a large share of all actions costs one partial row per task, not a
hot partition. Merging stored counters with new counts is a union followed
by the same kind of aggregate, which needs one exchange and no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.functions.text import ACTION_NAMES
from logpulse.functions.time import utc_date
from logpulse.schemas import COUNTER_COLUMNS


class ReconciliationError(AssertionError):
    """Counter tables that do not account for every valid line exactly once."""


def action_counts(actions: DataFrame, key: str, names: dict[str, str] = ACTION_NAMES) -> DataFrame:
    """Clicks, cart adds, purchases and favourites per value of ``key``; zero when none.

    ``names`` gives the counter that each action code feeds.
    """
    return actions.groupBy(key).agg(
        *[F.count_if(F.col("action_type") == code).alias(name)
          for code, name in names.items()])


def merchant_action_counts(actions: DataFrame) -> DataFrame:
    """Action counters per merchant id, compared as exact text."""
    return action_counts(actions, "merchant_id")


def brand_action_counts(actions: DataFrame) -> DataFrame:
    """Action counters per brand id across merchants."""
    return action_counts(actions, "brand_id")


def merchant_and_brand_counts(actions: DataFrame, names: dict[str, str] = ACTION_NAMES) -> DataFrame:
    """Both counter tables from one pass over the actions: ``counter`` (merchant or brand), ``id`` and the counters.

    Each task first adds up its actions per merchant and per brand, and only
    those sums are exchanged.
    """
    sets = [["merchant_id"], ["brand_id"]]
    counted = actions.groupingSets(sets, "merchant_id", "brand_id").agg(
        F.grouping("merchant_id").alias("by_brand"),
        *[F.count_if(F.col("action_type") == code).alias(name) for code, name in names.items()])
    by_brand = F.col("by_brand") == 1
    return counted.select(F.when(by_brand, "brand").otherwise("merchant").alias("counter"),
                          F.when(by_brand, F.col("brand_id")).otherwise(F.col("merchant_id")).alias("id"), *names.values())


def counts_of(both: DataFrame, counter: str) -> DataFrame:
    """One of the two tables of :func:`merchant_and_brand_counts`, keyed by ``merchant_id`` or ``brand_id``."""
    return both.where(F.col("counter") == counter).withColumnRenamed("id", f"{counter}_id").drop("counter")


def action_totals(actions: DataFrame) -> DataFrame:
    """Number of valid actions per action code, with the counter name."""
    names = F.create_map(*[F.lit(x) for kv in ACTION_NAMES.items() for x in kv])
    return (actions.groupBy("action_type").agg(F.count(F.lit(1)).alias("actions"))
            .select("action_type", names[F.col("action_type")].alias("action_name"), "actions"))


def daily_action_totals(actions: DataFrame) -> DataFrame:
    """Valid actions per UTC day of the message time and action code, with the counter name."""
    names = F.create_map(*[F.lit(x) for kv in ACTION_NAMES.items() for x in kv])
    return (actions.groupBy(utc_date(F.col("ts")).alias("day"), "action_type")
            .agg(F.count(F.lit(1)).alias("actions"))
            .select("day", "action_type", names[F.col("action_type")].alias("action_name"), "actions"))


def typed_counts(counts: DataFrame, key: str) -> DataFrame:
    """The key as text and the counters as ``bigint``, without other columns."""
    return counts.select(F.col(key).cast("string").alias(key),
                         *[F.col(c).cast("bigint").alias(c) for c in COUNTER_COLUMNS])


def summed_counts(counts: DataFrame, key: str) -> DataFrame:
    """One row per key with the sum of each counter; where one is null, the sum is unknown and null too."""
    return counts.groupBy(key).agg(
        *[F.when(F.bool_or(F.col(c).isNull()), F.lit(None).cast("bigint"))
          .otherwise(F.sum(c)).alias(c) for c in COUNTER_COLUMNS])


def merge_counts(stored: DataFrame, delta: DataFrame, key: str) -> DataFrame:
    """Stored counters plus new counts, per key.

    A key missing on one side contributes zero there. A stored null counter
    is unknown and stays null. Merging is associative, so applying the
    counts of any split of the input one part after another gives the same
    table as one merge of all of it.
    """
    return summed_counts(typed_counts(stored, key).unionByName(typed_counts(delta, key)), key)


def counter_totals(valid_lines: DataFrame, merchant_counts: DataFrame,
                   brand_counts: DataFrame) -> DataFrame:
    """One row: valid lines, and the sums of all counters by merchant and by brand."""
    summed = sum((F.col(c) for c in COUNTER_COLUMNS[1:]), F.col(COUNTER_COLUMNS[0]))
    parts = (valid_lines.select(F.lit("valid_lines").alias("name"), F.lit(1).cast("bigint").alias("n"))
             .unionByName(merchant_counts.select(F.lit("merchant_total").alias("name"),
                                                 summed.cast("bigint").alias("n")))
             .unionByName(brand_counts.select(F.lit("brand_total").alias("name"),
                                              summed.cast("bigint").alias("n"))))
    return parts.agg(*[
        F.coalesce(F.sum(F.when(F.col("name") == name, F.col("n"))), F.lit(0)).cast("bigint").alias(name)
        for name in ("valid_lines", "merchant_total", "brand_total")])


def check_reconciliation(totals: DataFrame) -> DataFrame:
    """Raise :class:`ReconciliationError` when the three totals differ; return the row otherwise."""
    row = totals.first()
    if row is None or not (row["valid_lines"] == row["merchant_total"] == row["brand_total"]):
        raise ReconciliationError(f"counter totals disagree: {row}")
    return totals
