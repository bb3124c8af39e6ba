"""Time windows over user actions and the purchase peak.

Windows are epoch-aligned on the message time: a window of ``size``
seconds starts at a multiple of ``slide`` seconds since 1970-01-01 UTC and
holds actions with ``ts`` in ``[start, start + size)``. The same
expressions serve batch tables and watermarked streams.

Top-1 questions (the peak window, the top merchant of a window) are
aggregates over ordered structs rather than sorts, so each task reduces its
rows to one candidate before anything is exchanged. Running records (the
updates a live job would issue) are computed day by day so no window
function ever sees more than one day of windows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpulse.functions.text import ACTION_CODES
from logpulse.functions.time import seconds, utc_date, utc_label
from logpulse.schemas import PEAK, PEAK_KEY

DEFAULT_SIZE = 15
DEFAULT_ACTION = "2"

# Value of both labels in a peak record that no window has set.
NO_WINDOW_LABEL = "0"


def window_column(ts: Column, size: int, slide: int | None = None) -> Column:
    """Spark's window struct for tumbling (slide omitted) or sliding windows."""
    if slide is None or slide == size:
        return F.window(ts, f"{size} seconds")
    return F.window(ts, f"{size} seconds", f"{slide} seconds")


def _count_in_windows(actions: DataFrame, size: int, slide: int | None,
                      keys: list[str], name: str) -> DataFrame:
    size = seconds(size)
    slide = seconds(slide) if slide is not None else None
    if slide is not None and slide > size:
        # Windows shorter than their slide leave gaps: each action falls in at
        # most one window, the one starting at the last multiple of the slide.
        start_s = F.floor(F.unix_seconds("ts") / slide) * slide
        inside = actions.where(F.unix_seconds("ts") < start_s + size)
        win = F.struct(F.timestamp_seconds(start_s).alias("start"),
                       F.timestamp_seconds(start_s + size).alias("end"))
        grouped = inside.groupBy(win.alias("window"), *keys)
    else:
        grouped = actions.groupBy(window_column(F.col("ts"), size, slide).alias("window"), *keys)
    return grouped.agg(F.count(F.lit(1)).alias(name)).select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *keys, name)


def tumbling_action_count(actions: DataFrame, size: int = DEFAULT_SIZE,
                          action: str = DEFAULT_ACTION) -> DataFrame:
    """Actions of one code per fixed window; windows without one give no row."""
    return _count_in_windows(actions.where(F.col("action_type") == action), size, None, [], "actions")


def sliding_action_count(actions: DataFrame, size: int = DEFAULT_SIZE, slide: int = 5,
                         action: str = DEFAULT_ACTION) -> DataFrame:
    """Actions of one code per overlapping window of ``size`` seconds every ``slide`` seconds.

    Where windows are made of whole slides, actions are counted once per slide,
    and each of these counts is then added to the windows that hold it.
    """
    chosen = actions.where(F.col("action_type") == action)
    size_s, slide_s = seconds(size), seconds(slide)
    if size_s % slide_s:
        return _count_in_windows(chosen, size, slide, [], "actions")
    panes = chosen.groupBy(F.floor(F.unix_seconds("ts") / slide_s).alias("pane")).agg(F.count(F.lit(1)).alias("n"))
    first = F.explode(F.sequence(F.col("pane") - (size_s // slide_s - 1), F.col("pane")))
    counts = panes.select(first.alias("first"), "n").groupBy("first").agg(F.sum("n").alias("actions"))
    return counts.select(F.timestamp_seconds(F.col("first") * slide_s).alias("window_start"),
                         F.timestamp_seconds(F.col("first") * slide_s + size_s).alias("window_end"), "actions")


def missed_actions(counts: DataFrame, streamed: DataFrame, closed_until: str) -> DataFrame:
    """Windows of which a stream left out actions that came after the window had closed.

    ``counts`` are those of all actions and ``streamed`` those that the stream
    wrote. Windows that end after ``closed_until``, the stream's last watermark,
    may still get more and aren't compared.
    """
    closed = counts.where(F.col("window_end") <= F.lit(closed_until).cast("timestamp"))
    written = streamed.select("window_start", F.col("actions").alias("counted"))
    compared = closed.join(written, "window_start", "left").withColumn("counted", F.coalesce("counted", F.lit(0)))
    return (compared.where("counted < actions")
            .select("window_start", "window_end", "actions", "counted", (F.col("actions") - F.col("counted")).alias("late")))


def window_labels(counts: DataFrame) -> DataFrame:
    """Each window with its start and exclusive end as ``yyyyMMdd-HHmmss`` UTC text."""
    return counts.select("window_start", "actions",
                         utc_label(F.col("window_start")).alias("time_start"),
                         utc_label(F.col("window_end")).alias("time_end"))


def _best(count: str) -> Column:
    """Aggregate picking the highest count, the earliest window on a tie."""
    return F.min(F.struct((-F.col(count)).alias("neg"), F.col("window_start"), F.col("window_end")))


def seed_peak(spark: SparkSession) -> DataFrame:
    """The record of a job that has seen no purchase yet."""
    return spark.createDataFrame([(PEAK_KEY, 0, NO_WINDOW_LABEL, NO_WINDOW_LABEL)], PEAK)


def peak_window(counts: DataFrame, count: str = "actions") -> DataFrame:
    """One row: the highest window count and the labels of the earliest window holding it.

    With no windows the row is the seed record (count 0, labels '0').
    """
    best = counts.agg(_best(count).alias("b"))
    found = F.col("b").isNotNull()
    return best.select(
        F.lit(PEAK_KEY).alias("my_key"),
        F.when(found, -F.col("b.neg")).otherwise(F.lit(0)).cast("bigint").alias("mom_most_tran"),
        F.when(found, utc_label(F.col("b.window_start"))).otherwise(F.lit(NO_WINDOW_LABEL)).alias("time_start"),
        F.when(found, utc_label(F.col("b.window_end"))).otherwise(F.lit(NO_WINDOW_LABEL)).alias("time_end"),
    )


def peak_window_by_action(actions: DataFrame, size: int = DEFAULT_SIZE) -> DataFrame:
    """The busiest window of each action code that occurs, with its count and labels."""
    counts = _count_in_windows(actions.where(F.col("action_type").isin(*ACTION_CODES)),
                               size, None, ["action_type"], "actions")
    best = counts.groupBy("action_type").agg(_best("actions").alias("b"))
    return best.select(
        "action_type",
        (-F.col("b.neg")).cast("bigint").alias("peak"),
        utc_label(F.col("b.window_start")).alias("time_start"),
        utc_label(F.col("b.window_end")).alias("time_end"),
    )


def read_peak(stored: DataFrame) -> DataFrame:
    """The stored purchase peak; a null count reads as 0, and a missing record is seeded.

    Only the row whose key is exactly the peak key counts; other records
    are ignored.
    """
    spark = stored.sparkSession
    found = stored.where(F.col("my_key") == PEAK_KEY).select(
        "my_key",
        F.coalesce(F.col("mom_most_tran").cast("bigint"), F.lit(0).cast("bigint")).alias("mom_most_tran"),
        "time_start", "time_end")
    seed = seed_peak(spark).join(found.select("my_key"), "my_key", "left_anti")
    return found.unionByName(seed)


def merge_peak(stored_peak: DataFrame, candidate: DataFrame) -> DataFrame:
    """Keep the stored record unless the candidate's count is strictly greater."""
    both = (stored_peak.select(*PEAK.names, F.lit(0).alias("_rank"))
            .unionByName(candidate.select(*PEAK.names, F.lit(1).alias("_rank"))))
    best = both.groupBy("my_key").agg(
        F.min(F.struct((-F.coalesce(F.col("mom_most_tran"), F.lit(0))).alias("neg"), "_rank",
                       "mom_most_tran", "time_start", "time_end")).alias("b"))
    return best.select("my_key", "b.mom_most_tran", "b.time_start", "b.time_end")


def update_peak_table(stored: DataFrame, candidate: DataFrame, own: Column | None = None) -> DataFrame:
    """The whole peak table after a run: the peak row replaced only when beaten.

    Where ``own``, a condition on the stored rows, holds, an earlier window of
    the same count beats the stored one too.

    The peak row is seeded when absent. A stored null count reads as 0 for
    the comparison but is kept as stored when not beaten. Other records are
    left alone.
    """
    spark = stored.sparkSession
    own = F.lit(False) if own is None else F.coalesce(own, F.lit(False))
    peak_rows = stored.where(F.col("my_key") == PEAK_KEY).select(
        *PEAK.names, F.lit(False).alias("_seeded"), own.alias("_own"))
    seed = (seed_peak(spark).join(peak_rows.select("my_key"), "my_key", "left_anti")
            .select(*PEAK.names, F.lit(True).alias("_seeded"), F.lit(False).alias("_own")))
    cand = candidate.select("my_key", *[F.col(c).alias(f"_new_{c}") for c in PEAK.names[1:]])
    joined = peak_rows.unionByName(seed).join(cand, "my_key", "left")
    old, new = F.coalesce(F.col("mom_most_tran"), F.lit(0)), F.col("_new_mom_most_tran")
    earlier = F.col("_own") & (new == old) & (F.col("_new_time_start") < F.col("time_start"))
    beaten = F.coalesce((new > old) | earlier, F.lit(False))
    updated = joined.select(
        "my_key",
        *[F.when(beaten, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in PEAK.names[1:]],
        (beaten | F.col("_seeded")).alias("changed"))
    others = stored.where(~(F.col("my_key") == PEAK_KEY) | F.col("my_key").isNull()).select(
        *PEAK.names, F.lit(False).alias("changed"))
    return updated.unionByName(others)


def peak_updates(counts: DataFrame, initial: int = 0, count: str = "actions") -> DataFrame:
    """The windows that set a new record, in time order: the updates a live job would issue.

    A window qualifies when its count is strictly greater than ``initial``
    and than every earlier window's. The running maximum is split by UTC
    day: a small table of per-day maxima gives the record before each day,
    and a window function partitioned by day finishes the comparison, so no
    task holds more than one day of windows.
    """
    # The day key is made non-nullable so the join infers no extra filter on
    # one side only; both sides then share one exchange and the counts are
    # computed once.
    day = F.coalesce(utc_date(F.col("window_start")), F.to_date(F.lit("1970-01-01")))
    windows = counts.select("window_start", "window_end", F.col(count).alias("_n"), day.alias("_day"))
    per_day = windows.groupBy("_day").agg(F.max("_n").alias("_day_max"))
    all_days = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = per_day.select("_day", F.max("_day_max").over(all_days).alias("_before_day"))
    in_day = Window.partitionBy("_day").orderBy("window_start").rowsBetween(Window.unboundedPreceding, -1)
    best_before = F.greatest(F.lit(initial).cast("bigint"),
                             F.coalesce(F.col("_before_day"), F.lit(initial)).cast("bigint"),
                             F.coalesce(F.max("_n").over(in_day), F.lit(initial)).cast("bigint"))
    return (windows.join(before, "_day")
            .withColumn("_best_before", best_before)
            .where(F.col("_n") > F.col("_best_before"))
            .select("window_start",
                    F.col("_n").cast("bigint").alias("mom_most_tran"),
                    utc_label(F.col("window_start")).alias("time_start"),
                    utc_label(F.col("window_end")).alias("time_end")))


def peak_over_days(counts: DataFrame, stored_peak: DataFrame, count: str = "actions") -> DataFrame:
    """The peak record after each day, as a job run once per day would keep it.

    Each day's best window (highest count, earliest on a tie) replaces the
    record only when strictly greater. The per-day table has one row per
    day, so the running pass over it is small.
    """
    day = utc_date(F.col("window_start"))
    per_day = (counts.groupBy(day.alias("day")).agg(_best(count).alias("b"))
               .select("day", (-F.col("b.neg")).cast("bigint").alias("n"),
                       utc_label(F.col("b.window_start")).alias("time_start"),
                       utc_label(F.col("b.window_end")).alias("time_end")))
    start = stored_peak.select(F.lit(None).cast("date").alias("day"),
                               F.col("mom_most_tran").cast("bigint").alias("n"),
                               "time_start", "time_end")
    # Order: the stored record first, then days ascending; the running best
    # is the highest count, the earliest entry on a tie.
    seq = F.coalesce(F.unix_date(F.col("day")), F.lit(-(2 ** 31)))
    entries = per_day.unionByName(start).withColumn("_seq", seq)
    running = Window.orderBy("_seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("_seq"),
                          F.col("time_start"), F.col("time_end"))).over(running)
    return (entries.withColumn("_rec", best)
            .where(F.col("day").isNotNull())
            .select("day", (-F.col("_rec.neg")).cast("bigint").alias("mom_most_tran"),
                    F.col("_rec.time_start").alias("time_start"),
                    F.col("_rec.time_end").alias("time_end")))


def merchant_window_counts(actions: DataFrame, size: int = DEFAULT_SIZE,
                           action: str = DEFAULT_ACTION) -> DataFrame:
    """Purchases per merchant in each window."""
    return _count_in_windows(actions.where(F.col("action_type") == action), size, None,
                             ["merchant_id"], "buys")


def top_merchant_per_window(merchant_counts: DataFrame) -> DataFrame:
    """The merchant with the most purchases in each window; ties go to the smallest id by code point."""
    best = merchant_counts.groupBy("window_start", "window_end").agg(
        F.min(F.struct((-F.col("buys")).alias("neg"), F.col("merchant_id"))).alias("b"))
    return best.select("window_start", "window_end",
                       F.col("b.merchant_id").alias("merchant_id"),
                       (-F.col("b.neg")).cast("bigint").alias("buys"))
