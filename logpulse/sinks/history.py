"""The table of all valid user actions, split by day, for offline analysis.

Actions come from raw archive cells, whose row key says when and where each
line was logged. Only actions whose row key a day doesn't hold yet are added,
so a run can be repeated, and the log can come in any parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from logpulse.functions.time import utc_date
from logpulse.operators.records import valid_user_lines, value_fields
from logpulse.sinks.batches import is_missing_path
from logpulse.sinks.cells import FEW_DAYS

FIELDS = ["user_id", "item_id", "cat_id", "merchant_id", "brand_id", "aux", "action_type"]
HISTORY = T.StructType([T.StructField(name, T.StringType(), True) for name in ["row_key", *FIELDS]]
                       + [T.StructField("day", T.DateType(), True)])


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """Every stored action with its day; none when nothing is stored."""
    try:
        return spark.read.schema(HISTORY).parquet(root)
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return spark.createDataFrame([], HISTORY)


def add_to_history(cells: DataFrame, root: str) -> None:
    """Add the valid actions of raw archive cells, each to the UTC day of its message.

    The day is null where the row key doesn't start with epoch milliseconds.
    """
    millis = F.regexp_extract("row_key", r"^([0-9]{1,13})(?:-|$)", 1).try_cast("bigint")
    valid = valid_user_lines(cells.select("row_key", F.col("value").alias("line")))
    actions = valid.select("row_key", *value_fields(F.col("line")), utc_date(F.timestamp_millis(millis)).alias("day")).persist()
    try:
        days = [r.day for r in actions.select("day").distinct().collect()]
        touched = F.col("day").isin([d for d in days if d is not None])
        stored = read_history(cells.sparkSession, root).where(touched | F.col("day").isNull() if None in days else touched)
        # Actions of days that hold none yet stay where they are.
        fresh = actions if stored.isEmpty() else actions.join(stored.select("row_key"), "row_key", "left_anti")
        if len(days) > FEW_DAYS:
            fresh = fresh.hint("rebalance", "day")
        fresh.select(*HISTORY.names).write.mode("append").option("compression", "zstd").partitionBy("day").parquet(root)
    finally:
        actions.unpersist()


def history_by_day(history: DataFrame) -> DataFrame:
    """Actions per day, with the distinct users and merchants."""
    return history.groupBy("day").agg(F.count(F.lit(1)).alias("actions"), F.count_distinct("user_id").alias("users"),
                                      F.count_distinct("merchant_id").alias("merchants"))
