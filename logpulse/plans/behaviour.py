"""Named jobs about what users do, each a function of ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logpulse.operators import behaviour as B
from logpulse.operators.loyalty import repeat_buyers
from logpulse.operators.records import filter_action
from logpulse.plans.from_tables import raw_archive_job, raw_messages
from logpulse.plans.jobs import user_actions_of
from logpulse.session import new_run_dir, shared_root
from logpulse.sinks.history import add_to_history, history_by_day, read_history


def abandoned_cart_job(spark: SparkSession, folder: str) -> DataFrame:
    """Items left in carts, so that their users can be reminded."""
    return B.abandoned_carts(user_actions_of(raw_messages(spark, folder), ["ts", "user_id", "item_id", "merchant_id", "action_type"]))


def visit_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per day: how many, how long, and how many led to a purchase."""
    return B.visit_report(user_actions_of(raw_messages(spark, folder), ["ts", "user_id", "action_type"]))


def brand_companions_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten brands to recommend beside each brand, by common buyers."""
    actions = user_actions_of(raw_messages(spark, folder), ["user_id", "brand_id", "action_type"])
    return B.brand_companions(filter_action(actions))


def repeat_buyer_job(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each customer buys again from a merchant, beside whether they did, to aim offers at those who may not."""
    shared_root(spark)
    return repeat_buyers(user_actions_of(raw_messages(spark, folder), ["ts", "user_id", "merchant_id", "action_type"]))


def offline_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """The day-by-day action table, made from the raw archive and the log; returns its size per day."""
    root = new_run_dir(spark, "history")
    add_to_history(raw_archive_job(spark, folder), root)
    return history_by_day(read_history(spark, root))
