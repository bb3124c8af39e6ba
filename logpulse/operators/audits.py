"""Checks of what arrived and what is archived, and the customer report per merchant."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logpulse.functions.time import utc_date
from logpulse.schemas import MESSAGE_KEY

# Offsets of one topic partition are sorted in blocks of two to this power.
BLOCK_BITS = 16


def delivery_audit(messages: DataFrame) -> DataFrame:
    """Lost, repeated and late messages of every topic partition.

    A message is late when one of a lower offset carries a later time. The
    latest time at lower offsets is a running maximum: it is taken over blocks
    of offsets first, then inside each block, so that no task sorts a whole
    topic partition.
    """
    partition = MESSAGE_KEY[:2]
    sent = (messages.groupBy(*MESSAGE_KEY)
            .agg(F.unix_micros(F.min("ts")).alias("sent"), F.count(F.lit(1)).alias("deliveries"))
            .withColumn("block", F.shiftright("src_offset", BLOCK_BITS)))
    blocks = sent.groupBy(*partition, "block").agg(F.max("sent").alias("latest"))
    earlier_blocks = Window.partitionBy(*partition).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*partition, "block", F.max("latest").over(earlier_blocks).alias("before"))
    lower_offsets = (Window.partitionBy(*partition, "block").orderBy("src_offset")
                     .rowsBetween(Window.unboundedPreceding, -1))
    lag = F.greatest("before", F.max("sent").over(lower_offsets)) - F.col("sent")
    return (sent.join(blocks, [*partition, "block"])
            .select(*MESSAGE_KEY, "deliveries", lag.alias("lag"))
            .groupBy(*partition)
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.sum(F.col("deliveries") - 1).alias("copies"),
                 F.min("src_offset").alias("first_offset"),
                 F.max("src_offset").alias("last_offset"),
                 (F.max("src_offset") - F.min("src_offset") + 1 - F.count(F.lit(1))).alias("missing"),
                 F.count_if(F.col("lag") > 0).alias("late"),
                 F.floor(F.greatest(F.max("lag"), F.lit(0)) / 1000).alias("max_lag_ms")))


def archive_differences(keyed_lines: DataFrame, cells: DataFrame) -> DataFrame:
    """Row keys on which the log and the raw archive disagree.

    ``missing`` lines have no cell, ``unmatched`` cells no line, and the text of
    ``changed`` ones differs.
    """
    logged = keyed_lines.select("row_key", "line", F.lit(True).alias("logged"))
    archived = cells.select("row_key", F.col("value").alias("stored"), F.lit(True).alias("archived"))
    status = (F.when(F.col("archived").isNull(), "missing")
              .when(F.col("logged").isNull(), "unmatched")
              .when(~F.col("line").eqNullSafe(F.col("stored")), "changed"))
    return (logged.join(archived, "row_key", "full_outer")
            .select("row_key", status.alias("status"), "line", "stored")
            .where("status IS NOT NULL"))


def merchant_customers(actions: DataFrame) -> DataFrame:
    """Users per merchant who clicked, bought, bought after a click, and bought on several days.

    Each user's first and last times are enough for all four, so copies of an
    action change nothing and no list of users is built.
    """
    clicked = F.when(F.col("action_type") == "0", F.col("ts"))
    bought = F.when(F.col("action_type") == "2", F.col("ts"))
    users = actions.groupBy("merchant_id", "user_id").agg(
        F.min(clicked).alias("first_click"), F.min(bought).alias("first_buy"), F.max(bought).alias("last_buy"))
    return users.groupBy("merchant_id").agg(
        F.count("first_click").alias("clickers"),
        F.count("first_buy").alias("buyers"),
        F.count_if(F.col("last_buy") >= F.col("first_click")).alias("converted"),
        F.count_if(utc_date(F.col("first_buy")) < utc_date(F.col("last_buy"))).alias("repeat_buyers"))
