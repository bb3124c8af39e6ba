"""Distinct visitors per merchant and day as sketches, which can be combined.

A sketch holds a few kilobytes however many users it has seen, and two of them
make that of all their users together, so someone who returns on another day,
or in another batch, is one visitor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logpulse.functions.time import utc_date
from logpulse.sinks.batches import read_batches, write_batch

SKETCH = T.StructType([T.StructField("merchant_id", T.StringType(), True), T.StructField("day", T.DateType(), True),
                       T.StructField("sketch", T.BinaryType(), True)])

# Two to this power are a sketch's cells; results are within about 2 %.
SKETCH_BITS = 12

ALL_DAYS = "all"


def add_visitors(actions: DataFrame, root: str, batch_id: str) -> None:
    """File the visitors of one batch, in place of any that it filed before."""
    sketches = actions.groupBy("merchant_id", utc_date(F.col("ts")).alias("day")).agg(
        F.hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch"))
    write_batch(sketches, root, batch_id)


def read_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visitors of each merchant per day, and of all days together."""
    daily = (read_batches(spark, root, SKETCH).groupBy("merchant_id", "day")
             .agg(F.hll_union_agg("sketch").alias("sketch")))
    periods = F.explode(F.array(F.col("day").cast("string"), F.lit(ALL_DAYS))).alias("period")
    return (daily.select("merchant_id", periods, "sketch").groupBy("merchant_id", "period")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("visitors")))
