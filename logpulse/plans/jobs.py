"""The log job: one pass over a batch of messages that drives every output.

``run_log_batch`` is what each micro-batch of the streaming job runs and
what a batch run over a whole table runs once. Its outputs are safe to
replay: archives append only absent cells, a batch replaces the counts and
error lines it has written before, and the peak is written only when beaten. A
Kafka error topic is at least once.

The deduplicated lines of the batch are persisted once and read by every
output, instead of re-reading and re-splitting the source for each.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.operators.archive import keyed_lines, keyed_valid_lines, raw_cells_of, structured_cells_of
from logpulse.operators.counts import counts_of, merchant_and_brand_counts
from logpulse.operators.lines import distinct_lines, route_error, route_user, split_lines
from logpulse.operators.records import line_outcomes, outcome_counts, project_user_actions, user_actions_with
from logpulse.operators.windows import tumbling_action_count
from logpulse.schemas import COUNTER_COLUMNS, ENVELOPE, LINE_KEY, OUTCOME_COUNTS, PEAK_KEY
from logpulse.sinks.batches import read_batches, write_batch
from logpulse.sinks.cells import append_new_cells, days_of, read_cell_store
from logpulse.sinks.counters import apply_counts, read_counter_store
from logpulse.sinks.outputs import error_records, forward_errors
from logpulse.sinks.peak import read_peak_store
from logpulse.sinks.windows import count_towards_peak
from logpulse.sources.messages import distinct_messages


@dataclass(frozen=True)
class Targets:
    """Where the job's outputs live. Any target left as None is skipped."""

    raw_archive: str | None = None
    structured_archive: str | None = None
    merchant_counts: str | None = None
    brand_counts: str | None = None
    peak: str | None = None
    # Purchases per window, by day, from which the peak is found; needed with it.
    windows: str | None = None
    errors: str | None = None
    error_kafka_servers: str | None = None
    # Lines per outcome of each batch, to watch the share of invalid lines.
    outcomes: str | None = None
    window_size: int = 15


def run_user_lines(user_lines: DataFrame, targets: Targets, batch_id: str, *, days: list | None = None,
                   run: str | None = None, new_to_run: bool = False) -> None:
    """Archive user lines raw, validate them, then update archives, counters and peak.

    ``user_lines`` must already be free of redelivered copies. ``days``
    lists the UTC days of the batch's messages (computed when omitted).
    ``run`` names what the batch is part of, such as a stream, and
    ``new_to_run`` says that the run cannot have archived these lines before.
    """
    filed = {"run": run or batch_id, "new_to_run": new_to_run, "distinct": True}
    if (targets.raw_archive or targets.structured_archive) and days is None:
        days = days_of(user_lines)
    if targets.raw_archive:
        append_new_cells(keyed_lines(user_lines), targets.raw_archive, raw_cells_of, days=days, **filed)
    if targets.structured_archive:
        append_new_cells(keyed_valid_lines(user_lines), targets.structured_archive,
                         structured_cells_of, days=days, **filed)
    actions = project_user_actions(user_lines).persist()
    counts = merchant_and_brand_counts(actions).persist()
    try:
        if targets.merchant_counts:
            apply_counts(counts_of(counts, "merchant"), targets.merchant_counts, "merchant_id", batch_id)
        if targets.brand_counts:
            apply_counts(counts_of(counts, "brand"), targets.brand_counts, "brand_id", batch_id)
        if targets.peak:
            count_towards_peak(tumbling_action_count(actions, targets.window_size), targets.windows, targets.peak,
                               batch_id, run)
    finally:
        counts.unpersist()
        actions.unpersist()


def lines_once(messages: DataFrame) -> DataFrame:
    """Every line of a batch of messages, without those of redelivered copies.

    Copies are dropped before the messages are split: all columns are needed, and
    a message is smaller than its lines with the source position on each. Where a
    stream has just left out messages by their position, they aren't exchanged anew.
    """
    return split_lines(distinct_messages(messages.select(*ENVELOPE.names)))


def run_log_batch(messages: DataFrame, targets: Targets, batch_id: str, *,
                  run: str | None = None, new_to_run: bool = False, parts: int | None = None) -> None:
    """Split, route and drive every output for one batch of messages.

    Redelivered copies inside the batch are dropped here; copies across
    batches are dropped by the archives' keys and, for all other outputs, by
    the stream that the batch comes from. ``run`` and
    ``new_to_run`` are those of :func:`run_user_lines`. ``parts`` bounds the
    partitions in which the lines are kept: every output reads them all, so a
    small batch should have few.
    """
    lines = lines_once(messages)
    lines = (lines.coalesce(parts) if parts else lines).persist()
    try:
        if targets.errors or targets.error_kafka_servers:
            forward_errors(error_records(route_error(lines)),
                           kafka_servers=targets.error_kafka_servers, path=targets.errors,
                           batch_id=batch_id)
        run_user_lines(route_user(lines), targets, batch_id, days=days_of(lines), run=run, new_to_run=new_to_run)
        if targets.outcomes:
            write_batch(outcome_counts(line_outcomes(lines)), targets.outcomes, batch_id)
    finally:
        lines.unpersist()


def read_outcome_totals(spark: SparkSession, root: str) -> DataFrame:
    """Lines per outcome over all batches stored at ``root``."""
    return read_batches(spark, root, OUTCOME_COUNTS).groupBy("outcome").agg(F.sum("lines").alias("lines"))


def store_report(spark: SparkSession, targets: Targets) -> DataFrame:
    """Rows of every store, with the sum of all known counters and the stored purchase peak."""
    def counters(root: str, key: str) -> DataFrame:
        known = [F.coalesce(F.col(c), F.lit(0)) for c in COUNTER_COLUMNS]
        return read_counter_store(spark, root, key).select(sum(known[1:], known[0]).alias("n"))

    peak = F.when(F.col("my_key") == PEAK_KEY, F.col("mom_most_tran"))
    uncounted = F.lit(None).cast("bigint").alias("n")
    stores = {
        "raw_archive": read_cell_store(spark, targets.raw_archive).select(uncounted),
        "structured_archive": read_cell_store(spark, targets.structured_archive).select(uncounted),
        "merchant_counts": counters(targets.merchant_counts, "merchant_id"),
        "brand_counts": counters(targets.brand_counts, "brand_id"),
        "peak": read_peak_store(spark, targets.peak).select(peak.alias("n")),
    }
    rows = [df.agg(F.lit(name).alias("store"), F.count(F.lit(1)).alias("rows"), F.sum("n").alias("total"))
            for name, df in stores.items()]
    return reduce(DataFrame.union, rows)


def user_actions_of(messages: DataFrame, fields: list[str] | None = None, *, action: str | None = None) -> DataFrame:
    """Valid user actions of a message table, each source line once.

    ``fields`` narrows the result to the source position and the named
    columns, so that removing copies shuffles only what the caller uses.
    ``action`` limits it to one action code.
    """
    lines = split_lines(messages)
    actions = project_user_actions(lines) if action is None else user_actions_with(lines, action)
    if fields is not None:
        actions = actions.select(*LINE_KEY, *fields)
    return distinct_lines(actions)
