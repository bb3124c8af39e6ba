"""Mixing sources to target weights on a low-discrepancy schedule.

The mix is a row of slots of equally many words. Slot n belongs to the source
whose share of the targets holds the n-th point of the golden-ratio sequence,
so every source is spread evenly and gets its share of any stretch of slots.
Where the points give a source more slots than its target fills, the last ones
are left out; where they give fewer, the missing ones follow at the end. A
source's documents stand in shuffled order, repeated end to end, those first
that fit whole into what its target leaves after full repeats; its first
slot takes the first words of that row, its next slot the next ones, and its
last one is cut at the target. Words without a slot are not taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logpulse.llm.common import saved, small_side, whole_text

#: Weights of the sources in code point order, null last, over and over.
WEIGHTS = (5, 2, 1)
#: Times that a document may be taken.
MAX_REPEATS = 3
#: Words in a slot, but for small tables, which get SLOTS slots or more.
SLOT_WORDS = 1_024
SLOTS = 1 << 16
#: Parts in which a source's documents, or all slots, are summed up side by side.
PARTS = 1 << 12
#: The golden ratio less one.
GOLDEN = 0.6180339887498949


def word_count(text: Column) -> Column:
    """Number of words, runs of anything but [\\x20\\x09-\\x0D]."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, number, source_size, target) from rows of (source, size).

    Targets share out the total size by weight. None exceeds max_repeats times
    its source's size; what is above goes to the others by weight, until none is
    above. The work after the first grouping is over one row for each source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    rows = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("number", F.row_number().over(order))
    rows = rows.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("number") - 1) % len(weights) + 1))
    rows = rows.withColumn("limit", (F.col("source_size") * max_repeats).cast("double"))
    # In the order in which sources reach their limits: a unit of weight gets `unit` if all before are at theirs.
    fills, every = Window.orderBy(F.col("limit") / F.col("weight"), "number"), Window.partitionBy()
    before = fills.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    rows = rows.withColumn("unit", left / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    free = F.first(F.when(F.col("limit") > F.col("unit") * F.col("weight"), F.col("unit")), ignorenulls=True)
    free = free.over(fills.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.least("limit", F.coalesce(free * F.col("weight"), F.col("limit")))
    return rows.select("source", "number", "source_size", target.alias("target"))


def _with_start(rows: DataFrame, part: Column, order: list[str], amount: Column) -> DataFrame:
    """rows with start: the sum of amount over the rows before of the same number, by part and then order.

    Parts are summed on their own first, so that no task sorts a whole source.
    """
    rows = rows.withColumn("part", part).withColumn("amount", amount)
    before = Window.partitionBy("number").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("number", "part").agg(F.sum("amount").alias("sum"))
    parts = parts.select("number", "part", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("earlier"))
    inside = Window.partitionBy("number", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("inside", F.coalesce(F.sum("amount").over(inside), F.lit(0)))
    return rows.join(parts, ["number", "part"]).withColumn("start", F.col("earlier") + F.col("inside")).drop("part", "amount", "earlier", "inside")


def slot_schedule(sources: DataFrame, slots: int, words: int) -> DataFrame:
    """(slot, number, turn): the source of each slot and its turn, from 0, among that source's slots.

    sources: number and target. Each source has as many slots of so many words
    as its target fills, the last one perhaps in part; those that the points
    don't give it are numbered from `slots` on. Points and shares are matched in
    small bins of the unit interval.
    """
    until = F.sum("target").over(Window.orderBy("number"))
    total = F.sum("target").over(Window.partitionBy())
    shares = sources.where("target > 0").select("number", (until / total).alias("high"), ((until - F.col("target")) / total).alias("low"))
    last = F.max("number").over(Window.partitionBy())
    shares = shares.withColumn("high", F.when(F.col("number") == last, F.lit(1.0)).otherwise(F.col("high")))
    bins = shares.withColumn("bin", F.explode(F.sequence(F.floor(F.col("low") * PARTS), F.floor(F.col("high") * PARTS))))
    # The point is n times the golden ratio, taken apart so that large n lose no digits.
    thousands, rest = F.floor(F.col("id") / 1_000_000), F.col("id") % 1_000_000
    point = (thousands * F.lit(1_000_000 * GOLDEN % 1) % 1 + rest * F.lit(GOLDEN)) % 1
    points = sources.sparkSession.range(slots).select(F.col("id").alias("slot"), point.alias("point"))
    points = points.withColumn("bin", F.floor(F.col("point") * PARTS))
    dealt = points.join(small_side(saved(bins)), "bin").where("point >= low and point < high").select("slot", "number")
    turns = _with_start(dealt, F.floor(F.col("slot") * PARTS / slots), ["slot"], F.lit(1)).withColumnRenamed("start", "turn")
    needed = sources.select("number", F.ceil(F.round("target") / words).alias("needed"))
    turns = saved(turns.join(small_side(needed), "number").where("turn < needed").select("slot", "number", "turn"))
    given = turns.groupBy("number").agg(F.count("*").alias("given"))
    short = needed.join(given, "number", "left").withColumn("given", F.coalesce("given", F.lit(0))).where("given < needed")
    missing = short.select("number", F.explode(F.sequence("given", F.col("needed") - 1)).alias("turn"))
    late = F.row_number().over(Window.orderBy("turn", "number")) - 1 + F.lit(slots)
    return turns.unionByName(missing.select(late.alias("slot"), "number", "turn"))


def _fitting_first(rows: DataFrame) -> DataFrame:
    """rows with fits: whether the document is one of those that fill what the target leaves after full repeats.

    They are the first ones in shuffled order, then the longest that fit the
    rest, so that in the end every other document is longer than what is left.
    """
    part, order = F.shiftrightunsigned("place", 52), ["place", "doc_id", "size", "row"]
    rows = rows.withColumn("room", F.round("target").cast("bigint") % F.col("source_size"))
    small = F.when(F.col("size") <= F.col("room"), F.col("size")).otherwise(0)
    rows = _with_start(rows, part, order, small)
    rows = saved(rows.withColumn("ahead", (F.col("size") <= F.col("room")) & (F.col("start") + F.col("size") <= F.col("room"))).drop("start"))
    rest = rows.groupBy("number").agg((F.first("room") - F.sum(F.when(F.col("ahead"), F.col("size")).otherwise(0))).alias("rest"))
    others = rows.where("not ahead").join(small_side(saved(rest)), "number").where("size <= rest")
    sizes = others.groupBy("number", "rest", "size").agg(F.count("*").alias("n")).groupBy("number", "rest")
    sizes = sizes.agg(F.sort_array(F.collect_list(F.struct("size", "n")), asc=False).alias("sizes"))
    picks = sizes.select("number", F.explode(F.expr("""
        aggregate(sizes, named_struct('rest', rest, 'picks', cast(array() as array<struct<size:bigint,times:bigint>>)), (s, x) -> named_struct(
            'rest', s.rest - x.size * least(x.n, s.rest div x.size),
            'picks', if(s.rest < x.size, s.picks, concat(s.picks, array(named_struct('size', x.size, 'times', least(x.n, s.rest div x.size)))))
        ), s -> s.picks)""")).alias("pick")).select("number", "pick.*")
    chosen = others.join(small_side(saved(picks)), ["number", "size"]).withColumn("number", F.struct("number", "size"))
    chosen = _with_start(chosen, part, order, F.lit(1)).where("start < times").select("row", F.lit(True).alias("chosen"))
    return rows.join(chosen, "row", "left").withColumn("fits", F.col("ahead") | F.coalesce("chosen", F.lit(False))).drop("room", "ahead", "chosen", "row")


def _mixed(docs: DataFrame, weights: tuple[int, ...], max_repeats: int) -> tuple[DataFrame, int]:
    """What mix_sources returns, but with the slots in which each round of a document starts; and the number of slots."""
    rows = docs.select("doc_id", "source", word_count(whole_text()).alias("size"))
    rows = saved(rows.withColumn("row", F.monotonically_increasing_id()))
    sources = saved(source_targets(rows, weights, max_repeats))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    words = max(1, min(SLOT_WORDS, total // SLOTS))
    slots = slot_schedule(sources, -(-total // words), words)

    side = small_side(sources.withColumnRenamed("source", "of"))
    rows = rows.join(side, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    shuffled = F.xxhash64(F.lit("mix"), "doc_id")
    full = _fitting_first(rows.where("size > 0").withColumn("place", shuffled))
    part = F.shiftrightunsigned("place", 52) + F.when(F.col("fits"), 0).otherwise(PARTS)
    full = _with_start(full, part, ["place", "doc_id", "size"], F.col("size"))
    # Each time that the document comes round, cut where slots end.
    full = full.withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
    full = full.withColumn("begin", F.col("round") * F.col("source_size") + F.col("start")).withColumn("end", F.col("begin") + F.col("size"))
    cuts = full.withColumn("turn", F.explode(F.sequence(F.floor(F.col("begin") / words), F.floor((F.col("end") - 1) / words))))
    cuts = cuts.join(slots, ["number", "turn"], "left")
    until = F.least("end", (F.col("turn") + 1) * words, F.round("target").cast("bigint"))
    part = F.when(F.col("slot").isNotNull(), F.greatest(F.lit(0), until - F.greatest("begin", F.col("turn") * words))).otherwise(0)
    starts = [F.min(F.when((part > 0) & (F.col("round") == i), F.col("slot"))) for i in range(max_repeats)]
    columns = ["doc_id", "source", "size", "source_size", "target"]
    taken = cuts.groupBy(*columns, "start").agg(F.sum(part).alias("taken"), F.array_compact(F.array(*starts)).alias("slots"))
    none = rows.where("size = 0").select(*columns, F.lit(0).cast("bigint").alias("taken"), F.array().cast("array<bigint>").alias("slots"))
    return taken.drop("start").unionByName(none), -(-total // words)


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How many of each document's words the mix of all sources takes.

    Returns doc_id, source, size, source_size, target, taken and slot, the first
    slot in which the document stands, for each row of docs; sizes are in words.
    Slot is null for documents of which nothing is taken. A document's order
    within its source depends only on its doc_id, so reruns agree; rows that
    repeat a doc_id, or have none, are documents of their own. Taken words add up to the
    source's target, rounded to whole words, and no document is taken more than max_repeats times. Null
    is a source of its own; texts without words take nothing. Other columns are
    ignored, and an empty table gives an empty result.
    """
    rows = _mixed(docs, weights, max_repeats)[0]
    return rows.select("doc_id", "source", "size", "source_size", "target", "taken", F.get("slots", F.lit(0)).alias("slot"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The documents of the mix in the order of their slots, each as often as it is taken, to the nearest whole time.

    Only one document of a source can be taken in part, and it is longer than
    what the whole ones leave of the target. Documents without a doc_id can't be
    told apart; each stands once, at the end.
    """
    rows, slots = _mixed(docs, weights, max_repeats)
    times = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    places = rows.where("size > 0 and doc_id is not null").select("doc_id", F.slice("slots", F.lit(1), times).alias("slots")).where("size(slots) > 0")
    places = places.groupBy("doc_id").agg(F.max("slots").alias("slots"))
    whole = docs.select("doc_id", F.struct(*docs.columns).alias("doc"))
    found = whole.where("doc_id is not null").join(places.hint("shuffle_hash"), "doc_id").select("doc", F.explode("slots").alias("slot"))
    found = found.unionByName(whole.where("doc_id is null").select("doc", F.lit(slots).cast("bigint").alias("slot")))
    # Slots are equally long, so equal stretches of them make tasks of equal size.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    task = F.least(F.lit(tasks - 1), F.floor(F.col("slot") * tasks / max(1, slots))).cast("int")
    return found.repartitionById(tasks, task).sortWithinPartitions("slot").select("doc.*")
