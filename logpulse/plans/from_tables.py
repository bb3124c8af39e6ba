"""Named jobs over a folder of tables, each a function of ``(spark, folder)``.

The folder holds one Parquet file or folder per table, ``<name>.parquet``:
``log_messages`` (the delivered messages) and the stored state the jobs
read back, ``merchant_counts``, ``brand_counts``, ``peak_state`` and
``raw_cells``. Jobs with side outputs write under a fresh folder in the
session's shared checkpoint location and return what they read back.

Redelivered copies of a message are dropped where it is cheapest: after
the narrow per-line work, on the columns still needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.operators import counts as C
from logpulse.operators import lines as L
from logpulse.operators import records as R
from logpulse.operators import windows as W
from logpulse.operators.archive import keyed_lines, keyed_valid_lines, raw_cells_of, structured_cells_of
from logpulse.plans.jobs import Targets, run_user_lines, user_actions_of
from logpulse.schemas import CELL, LINE_KEY
from logpulse.session import new_run_dir, new_table_name
from logpulse.sinks.cells import create_cell_store
from logpulse.sinks.counters import apply_counts, create_counter_store, read_counter_store
from logpulse.sinks.keyed import append_absent_rows, create_keyed_table, merged_with_keyed_counts
from logpulse.sinks.outputs import error_records, forward_errors, write_lines_by_route, write_quarantine
from logpulse.sinks.peak import create_peak_store, read_peak_store, update_peak_store
from logpulse.sources.messages import distinct_messages, read_message_files

# Batch id under which a whole-table run applies its counts.
TABLE_BATCH_ID = "log_messages"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def raw_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The message table as delivered, copies included, with the envelope checked."""
    return read_message_files(spark, f"{folder.rstrip('/')}/log_messages.parquet")


# Messages and lines

def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages with the envelope schema, one row per source position."""
    return distinct_messages(raw_messages(spark, folder))


def dedupe_redelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Drop redelivered copies; equal payloads at different offsets are all kept."""
    return distinct_messages(raw_messages(spark, folder))


def message_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's payload as text with its envelope, once per message."""
    return L.message_values(distinct_messages(raw_messages(spark, folder)))


def split_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every message with its position."""
    return L.split_lines(distinct_messages(raw_messages(spark, folder)))


def drop_short_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines longer than four characters."""
    return L.distinct_lines(L.drop_short_lines(L.split_lines(raw_messages(spark, folder))))


def tag_route(spark: SparkSession, folder: str) -> DataFrame:
    """Kept lines with their route."""
    return L.tag_route(drop_short_lines(spark, folder))


def route_user(spark: SparkSession, folder: str) -> DataFrame:
    """User lines."""
    return L.distinct_lines(L.route_user(L.split_lines(raw_messages(spark, folder))))


def route_merchant(spark: SparkSession, folder: str) -> DataFrame:
    """Merchant lines."""
    return L.distinct_lines(L.route_merchant(L.split_lines(raw_messages(spark, folder))))


def merchant_route_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Merchant lines per merchant id."""
    lines = L.merchant_ids(L.route_merchant(L.split_lines(raw_messages(spark, folder))))
    return L.distinct_lines(lines).groupBy("merchant_id").agg(F.count(F.lit(1)).alias("lines"))


def route_error(spark: SparkSession, folder: str) -> DataFrame:
    """Error lines."""
    return L.distinct_lines(L.route_error(L.split_lines(raw_messages(spark, folder))))


def partition_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Write kept lines into one folder per route and return them as read back."""
    root = new_run_dir(spark, "lines-by-route")
    write_lines_by_route(tag_route(spark, folder), root)
    return spark.read.parquet(root).select(*L.LINE_COLUMNS, "route")


# User lines

def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every user line."""
    return R.tokenize(route_user(spark, folder))


def filter_arity(spark: SparkSession, folder: str) -> DataFrame:
    """User lines with exactly 14 tokens."""
    return R.filter_arity(tokenize(spark, folder))


def filter_action_code(spark: SparkSession, folder: str) -> DataFrame:
    """User lines whose last token is an action code."""
    return R.filter_action_code(tokenize(spark, folder))


def filter_numeric_fields(spark: SparkSession, folder: str) -> DataFrame:
    """User lines whose value tokens before the action are ASCII digits."""
    return R.filter_numeric_fields(tokenize(spark, folder))


def line_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """The outcome of every line."""
    return L.distinct_lines(R.line_outcomes(L.split_lines(raw_messages(spark, folder))))


def _outcome_of_each_line(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's key and outcome; texts are left out before copies are removed."""
    outcomes = R.line_outcomes(L.split_lines(raw_messages(spark, folder)))
    return L.distinct_lines(outcomes.select(*LINE_KEY, "outcome"))


def outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per outcome."""
    return R.outcome_counts(_outcome_of_each_line(spark, folder))


def invalid_user_lines(spark: SparkSession, folder: str) -> DataFrame:
    """User lines that fail validation, written to a quarantine table with the reason."""
    invalid = L.distinct_lines(R.invalid_user_lines(L.split_lines(raw_messages(spark, folder))))
    root = new_run_dir(spark, "quarantine")
    write_quarantine(invalid, root)
    return spark.read.parquet(root).select(*LINE_KEY, "ts", "line", "reason")


def project_user_actions(spark: SparkSession, folder: str) -> DataFrame:
    """The seven value fields of every valid user line."""
    return user_actions_of(raw_messages(spark, folder))


def _actions(spark: SparkSession, folder: str, *fields: str) -> DataFrame:
    """Valid user actions with only the named fields (and the source position)."""
    return user_actions_of(raw_messages(spark, folder), list(fields))


def filter_action(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases among the user actions."""
    return R.filter_action(project_user_actions(spark, folder), "2")


def label_value_map(spark: SparkSession, folder: str) -> DataFrame:
    """Labels mapped to values for every valid user line."""
    return R.label_value_map(route_user(spark, folder))


def with_row_key(spark: SparkSession, folder: str) -> DataFrame:
    """Archive row keys of every user line."""
    return R.with_row_key(route_user(spark, folder))


# Counters

def merchant_action_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Action counters per merchant."""
    return C.merchant_action_counts(_actions(spark, folder, "merchant_id", "action_type"))


def brand_action_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Action counters per brand."""
    return C.brand_action_counts(_actions(spark, folder, "brand_id", "action_type"))


def action_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Valid actions per action code."""
    return C.action_totals(_actions(spark, folder, "action_type"))


def daily_action_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Valid actions per UTC day and action code."""
    return C.daily_action_totals(_actions(spark, folder, "ts", "action_type"))


def counter_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines against the merchant and brand counter totals; fails when they differ.

    Valid lines are counted from the per-outcome classification, the
    counters from the pattern-matched actions, so the check compares two
    independent paths.
    """
    valid = _outcome_of_each_line(spark, folder).where("outcome = 'valid'")
    actions = _actions(spark, folder, "merchant_id", "brand_id", "action_type").persist()
    try:
        totals = C.counter_totals(valid, C.merchant_action_counts(actions),
                                  C.brand_action_counts(actions))
        return C.check_reconciliation(spark.createDataFrame([totals.first()], totals.schema))
    finally:
        actions.unpersist()


def _merged_counts(spark: SparkSession, folder: str, key: str, stored_name: str) -> DataFrame:
    """The stored counters, kept in buckets of their key, plus those of the message table; only the latter are exchanged."""
    name = new_table_name(stored_name)
    create_keyed_table(table(spark, folder, stored_name), name, key)
    return merged_with_keyed_counts(C.action_counts(_actions(spark, folder, key, "action_type"), key), name, key)


def merge_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored merchant counters plus the counts of the message table."""
    return _merged_counts(spark, folder, "merchant_id", "merchant_counts")


def merge_brand_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored brand counters plus the counts of the message table."""
    return _merged_counts(spark, folder, "brand_id", "brand_counts")


def _counts_upsert(spark: SparkSession, folder: str, key: str, stored_name: str) -> DataFrame:
    root = new_run_dir(spark, f"{stored_name}-store")
    create_counter_store(table(spark, folder, stored_name), root, key)
    delta = C.action_counts(_actions(spark, folder, key, "action_type"), key)
    apply_counts(delta, root, key, TABLE_BATCH_ID)
    return read_counter_store(spark, root, key)


def merchant_counts_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the table's merchant counts to a copy of the stored counters, once, and read it back."""
    return _counts_upsert(spark, folder, "merchant_id", "merchant_counts")


def brand_counts_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the table's brand counts to a copy of the stored counters, once, and read it back."""
    return _counts_upsert(spark, folder, "brand_id", "brand_counts")


# Windows and the peak

def tumbling_action_count(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases per 15-second window."""
    return W.tumbling_action_count(user_actions_of(raw_messages(spark, folder), ["ts", "action_type"], action="2"), 15, "2")


def sliding_action_count(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases per 15-second window sliding by 5 seconds."""
    return W.sliding_action_count(_actions(spark, folder, "ts", "action_type"), 15, 5, "2")


def window_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase windows with their text labels."""
    return W.window_labels(tumbling_action_count(spark, folder))


def peak_window(spark: SparkSession, folder: str) -> DataFrame:
    """The 15-second window with the most purchases."""
    return W.peak_window(tumbling_action_count(spark, folder))


def peak_window_10s(spark: SparkSession, folder: str) -> DataFrame:
    """The 10-second window with the most purchases."""
    return W.peak_window(W.tumbling_action_count(_actions(spark, folder, "ts", "action_type"), 10, "2"))


def peak_window_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """The hour with the most purchases."""
    return W.peak_window(W.tumbling_action_count(_actions(spark, folder, "ts", "action_type"), 3600, "2"))


def sliding_peak_window(spark: SparkSession, folder: str) -> DataFrame:
    """The 15-second window, sliding by 5 seconds, with the most purchases."""
    return W.peak_window(sliding_action_count(spark, folder))


def peak_window_by_action(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest 15-second window of each action code."""
    return W.peak_window_by_action(_actions(spark, folder, "ts", "action_type"), 15)


def read_peak(spark: SparkSession, folder: str) -> DataFrame:
    """The stored purchase peak, seeded when absent."""
    return W.read_peak(table(spark, folder, "peak_state"))


def merge_peak(spark: SparkSession, folder: str) -> DataFrame:
    """The stored peak, replaced by this table's peak when strictly beaten."""
    return W.merge_peak(read_peak(spark, folder), peak_window(spark, folder))


def peak_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The windows that set a new purchase record, in time order."""
    return W.peak_updates(tumbling_action_count(spark, folder), 0)


def peak_over_days(spark: SparkSession, folder: str) -> DataFrame:
    """The peak record after each day, starting from the stored peak."""
    return W.peak_over_days(tumbling_action_count(spark, folder), read_peak(spark, folder))


def merchant_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases per merchant per 15-second window."""
    return W.merchant_window_counts(_actions(spark, folder, "ts", "merchant_id", "action_type"), 15, "2")


def top_merchant_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """The merchant with the most purchases in each 15-second window."""
    return W.top_merchant_per_window(merchant_window_counts(spark, folder))


def peak_transaction_job(spark: SparkSession, folder: str) -> DataFrame:
    """Update a copy of the stored peak table with this table's peak and read it back."""
    root = new_run_dir(spark, "peak-store")
    create_peak_store(table(spark, folder, "peak_state"), root)
    update_peak_store(root, peak_window(spark, folder))
    return read_peak_store(spark, root)


# Archives and errors

def raw_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Add a cell for every user line absent from the raw archive; returns the whole archive.

    The archive is kept in buckets of its row key: made from the stored cells
    here, it can take any number of later runs without moving them again.
    """
    archive = new_table_name("raw_archive")
    create_keyed_table(table(spark, folder, "raw_cells").select(*CELL.names), archive, "row_key")
    user = keyed_lines(L.route_user(L.split_lines(raw_messages(spark, folder))))
    append_absent_rows(raw_cells_of(user), archive, "row_key")
    return spark.table(archive)


def structured_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the per-label cells of every valid user line to a new archive and read it back."""
    root = new_run_dir(spark, "structured-archive")
    user = L.route_user(L.split_lines(raw_messages(spark, folder)))
    structured_cells_of(keyed_valid_lines(user).distinct()).write.parquet(root)
    return spark.read.parquet(root)


def error_forward_job(spark: SparkSession, folder: str) -> DataFrame:
    """Forward every error line, unchanged and keyless, and return what was sent."""
    root = new_run_dir(spark, "error-topic")
    forward_errors(error_records(route_error(spark, folder)), path=root)
    return spark.read.parquet(root).select("topic", "value")


# Whole jobs

def new_stores(spark: SparkSession, folder: str, *, with_errors: bool = True) -> Targets:
    """Stores for one run of the job, holding what the folder's stored tables hold."""
    targets = Targets(
        raw_archive=new_run_dir(spark, "raw-archive"),
        structured_archive=new_run_dir(spark, "structured-archive"),
        merchant_counts=new_run_dir(spark, "merchant-counts"),
        brand_counts=new_run_dir(spark, "brand-counts"),
        peak=new_run_dir(spark, "peak"),
        windows=new_run_dir(spark, "purchases"),
        errors=new_run_dir(spark, "error-topic") if with_errors else None,
        outcomes=new_run_dir(spark, "outcomes"),
    )
    create_cell_store(table(spark, folder, "raw_cells"), targets.raw_archive)
    create_cell_store(None, targets.structured_archive)
    create_counter_store(table(spark, folder, "merchant_counts"), targets.merchant_counts, "merchant_id")
    create_counter_store(table(spark, folder, "brand_counts"), targets.brand_counts, "brand_id")
    create_peak_store(table(spark, folder, "peak_state"), targets.peak)
    return targets


def user_log_job(spark: SparkSession, folder: str) -> DataFrame:
    """Process user lines into every store; returns the valid user actions."""
    targets = new_stores(spark, folder, with_errors=False)
    root = new_run_dir(spark, "user-actions")
    user = route_user(spark, folder).persist()
    try:
        run_user_lines(user, targets, TABLE_BATCH_ID)
        R.project_user_actions(user).write.parquet(root)
    finally:
        user.unpersist()
    return spark.read.parquet(root)
