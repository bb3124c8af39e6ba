"""Named audit, repair and report jobs, each a function of ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.operators.archive import structured_cells_of
from logpulse.operators.audits import archive_differences, delivery_audit, merchant_customers
from logpulse.operators.counts import merchant_and_brand_counts
from logpulse.operators.lines import split_lines
from logpulse.operators.records import project_user_actions, valid_user_lines, value_fields
from logpulse.plans.from_tables import raw_messages, table, with_row_key
from logpulse.session import new_run_dir


def delivery_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lost, repeated and late messages per topic partition, to choose the lateness limit by."""
    return delivery_audit(raw_messages(spark, folder))


def archive_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """User lines the raw archive lacks or holds with another text, and cells without a line."""
    return archive_differences(with_row_key(spark, folder), table(spark, folder, "raw_cells"))


def merchant_customer_report(spark: SparkSession, folder: str) -> DataFrame:
    """Users per merchant who clicked, bought, were converted and came back."""
    actions = project_user_actions(split_lines(raw_messages(spark, folder)))
    return merchant_customers(actions.select("merchant_id", "user_id", "action_type", "ts"))


def archive_rebuild_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counter tables and structured archive made anew from the raw archive; returns the counters.

    For use after counts were lost or doubled. A cell's text is one line as it
    stands, and equal lines under different row keys all count.
    """
    root = new_run_dir(spark, "rebuild")
    valid = valid_user_lines(table(spark, folder, "raw_cells").select("row_key", F.col("value").alias("line")))
    structured_cells_of(valid).write.parquet(f"{root}/structured")
    actions = valid.select(*value_fields(F.col("line")))
    merchant_and_brand_counts(actions).write.partitionBy("counter").parquet(f"{root}/counters")
    return spark.read.parquet(f"{root}/counters").select("counter", "id", "click", "add", "buy", "favor")
