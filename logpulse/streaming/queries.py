"""Structured Streaming queries over a stream of log messages.

Each output runs as its own query with its own checkpoint, so a slow or
failed output does not hold back the others and each resumes from its
own saved progress:

* counters, archives and the whole job take each micro-batch in
  ``foreachBatch``. Messages that an earlier batch has taken are left out, by
  the ranges of offsets kept beside the checkpoint (:mod:`logpulse.streaming.seen`),
  and a batch that runs again replaces what it wrote. These queries keep no
  stream state, and count every message however late;
* error lines go to a topic or to Spark's exactly-once file sink;
* windowed outputs carry a watermark on the message time and emit each
  window once, when it closes; the peak and the top merchant are ranked
  inside ``foreachBatch`` over the windows that closed in that batch. Their
  state holds open windows only.

Batch ids restart at 0 with a new checkpoint, so the store keys of a
query combine the query's own id with the micro-batch id. Spark keeps that id
in the checkpoint: it survives a restart and is new with a new checkpoint,
also at an old path.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from logpulse.operators import counts as C
from logpulse.operators import lines as L
from logpulse.operators import records as R
from logpulse.operators import windows as W
from logpulse.plans.jobs import Targets, run_log_batch
from logpulse.schemas import LINE_KEY
from logpulse.sinks.visitors import add_visitors
from logpulse.sources.messages import spread_small_input

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Default lateness after which a window closes.
DEFAULT_LATENESS = "1 minute"


@dataclass(frozen=True)
class MicroBatch:
    """Where a micro-batch stands in its stream."""

    run: str
    number: int
    may_repeat: bool  # the first one after a start may have been written before

    @property
    def key(self) -> str:
        return f"{self.run}-{self.number}"


BatchFunction = Callable[[DataFrame, MicroBatch], None]


def _start_writer(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Start a query whose state has as many partitions as the cluster has cores.

    A query keeps the number of shuffle partitions it starts with, and saves the
    state of each after every micro-batch. State here is that of open windows, so
    it needs no more partitions for a larger backlog.
    """
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(spark.sparkContext.defaultParallelism))
    try:
        return writer.start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)


def _start(df: DataFrame, checkpoint: str, trigger: dict | None, batch_fn: BatchFunction, *,
           stateful: bool = False) -> StreamingQuery:
    """Run ``batch_fn`` on every micro-batch, persisted and spread over all cores."""
    first = None

    def run(batch: DataFrame, number: int) -> None:
        nonlocal first
        first = number if first is None else first
        own = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch = spread_small_input(batch).persist()
        try:
            batch_fn(batch, MicroBatch(own, number, may_repeat=number == first))
        finally:
            batch.unpersist()

    writer = df.writeStream.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    writer = writer.foreachBatch(run)
    return _start_writer(writer, df.sparkSession) if stateful else writer.start()


def purchase_windows(messages: DataFrame, *, size: int = W.DEFAULT_SIZE, action: str = W.DEFAULT_ACTION,
                     lateness: str = DEFAULT_LATENESS, by_merchant: bool = False) -> DataFrame:
    """Windowed counts of one action code, emitted once per window when it closes.

    Rows whose window has closed when they arrive are dropped; a late row of an
    open window still counts. Copies of a line count once: their keys are kept
    for as long as their window is open.
    """
    actions = R.user_actions_with(L.split_lines(messages), action).withWatermark("ts", lateness)
    actions = actions.withColumn("window", W.window_column(F.col("ts"), size)).dropDuplicates([*LINE_KEY, "window"])
    keys = ["merchant_id"] if by_merchant else []
    name = "buys" if by_merchant else "actions"
    counted = actions.groupBy("window", *keys).agg(F.count(F.lit(1)).alias(name))
    return counted.select(F.col("window.start").alias("window_start"),
                          F.col("window.end").alias("window_end"), *keys, name)


def start_window_count_stream(messages: DataFrame, path: str, checkpoint: str, *,
                              size: int = W.DEFAULT_SIZE, lateness: str = DEFAULT_LATENESS,
                              trigger: dict | None = None) -> StreamingQuery:
    """Write purchase counts per window to an exactly-once Parquet sink as windows close."""
    windows = purchase_windows(messages, size=size, lateness=lateness)
    writer = windows.writeStream.option("checkpointLocation", checkpoint).outputMode("append")
    if trigger:
        writer = writer.trigger(**trigger)
    return _start_writer(writer.format("parquet").option("path", path), messages.sparkSession)


def _start_on_windows(windows: DataFrame, checkpoint: str, trigger: dict | None,
                      batch_fn: BatchFunction) -> StreamingQuery:
    """Run ``batch_fn`` on the windows that each micro-batch closes.

    Every partition is computed first, since the windows' state is only saved
    for those that are.
    """
    def apply(batch: DataFrame, at: MicroBatch) -> None:
        if batch.count():
            batch_fn(batch, at)

    return _start(windows, checkpoint, trigger, apply, stateful=True)
