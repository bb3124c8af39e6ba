"""What users do: carts they leave, visits they make, and brands they buy together."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.functions.time import utc_date

# Time without an action after which a user's next one starts a new visit.
VISIT_GAP = "30 minutes"

# Companions listed for each brand.
COMPANIONS = 10

# Parts into which brands are dealt at least; a user's brands are sent to every part that has one of them.
LEAST_PARTS = 32


def abandoned_carts(actions: DataFrame) -> DataFrame:
    """Items that a user put into the cart and has not bought since, with the time and merchant of the last add.

    Each user's last add and last purchase of an item decide, so the order of
    arrival and copies of an action don't matter. Of several merchants at the
    same time the smallest id by code point is named.
    """
    added, bought = F.col("action_type") == "1", F.col("action_type") == "2"
    last = F.min(F.when(added, F.struct((-F.unix_micros("ts")).alias("minus_time"), "merchant_id", "ts")))
    items = actions.groupBy("user_id", "item_id").agg(last.alias("add"), F.max(F.when(bought, F.col("ts"))).alias("bought_at"))
    left = items.where(F.col("add").isNotNull() & (F.col("bought_at").isNull() | (F.col("bought_at") < F.col("add.ts"))))
    return left.select("user_id", "item_id", F.col("add.ts").alias("added_at"), "add.merchant_id")


def visit_report(actions: DataFrame, gap: str = VISIT_GAP) -> DataFrame:
    """Visits per UTC day on which they started: how many, by how many users, how long, and how many with a purchase.

    A visit ends when the user's next action is more than ``gap`` away.
    """
    visits = actions.groupBy("user_id", F.session_window("ts", gap)).agg(
        F.count(F.lit(1)).alias("actions"), F.max((F.col("action_type") == "2").cast("int")).alias("buying"),
        F.min("ts").alias("first"), F.max("ts").alias("last"))
    # Per user first, so that users of a day are counted without listing them.
    users = visits.groupBy(utc_date(F.col("first")).alias("day"), "user_id").agg(
        F.count(F.lit(1)).alias("visits"), F.count_if(F.col("actions") == 1).alias("single"), F.sum("buying").alias("buying"),
        F.sum(F.unix_micros("last") - F.unix_micros("first")).alias("micros"))
    return users.groupBy("day").agg(
        F.sum("visits").alias("visits"), F.count(F.lit(1)).alias("users"), F.sum("single").alias("single"),
        F.sum("buying").alias("buying"), (F.sum("micros") / 1e6 / F.sum("visits")).alias("mean_seconds"))


def _companions_in_part(parts: int, most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Finds the companions of one part's brands, given what every buyer of these brands has bought."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = [b for b in batches if b.num_rows]
        if not filled:
            return
        users = pa.Table.from_batches(filled)
        found = pc.list_flatten(users["brands"]).combine_chunks().dictionary_encode()
        # Brands are numbered in the order of their ids.
        order = pc.array_sort_indices(found.dictionary).to_numpy()
        names = found.dictionary.take(pa.array(order))
        bought = np.argsort(order)[found.indices.to_numpy()]
        buyers = np.zeros(len(names), "int64")
        buyers[bought] = pc.list_flatten(users["buyers"]).to_numpy()
        ends = np.cumsum(pc.list_value_length(users["brands"]).to_numpy())
        starts = np.append(0, ends[:-1])

        part = users["part"][0].as_py()
        own = np.array([zlib.crc32(name.encode()) % parts == part for name in names.to_pylist()])
        at = np.flatnonzero(own[bought])
        at = at[np.argsort(bought[at], kind="stable")]
        own_brands, firsts = np.unique(bought[at], return_index=True)
        for brand, places in zip(own_brands, np.split(at, firsts[1:]), strict=True):
            lists = [bought[starts[u]:ends[u]] for u in np.searchsorted(ends, places, side="right")]
            common = np.bincount(np.concatenate(lists), minlength=len(names))
            common[brand] = 0
            others = np.flatnonzero(common)
            similarity = common[others] / (buyers[brand] + buyers[others] - common[others])
            if len(others) > most:
                best = similarity >= np.partition(similarity, -most)[-most]
                others, similarity = others[best], similarity[best]
            ranked = np.argsort(-similarity, kind="stable")[:most]
            others = others[ranked]
            yield pa.RecordBatch.from_arrays([
                pa.array([names[int(brand)].as_py()] * len(others), pa.string()), pa.array(range(1, len(others) + 1), pa.int32()),
                names.take(pa.array(others)), pa.array(common[others]), pa.array(similarity[ranked])],
                ["brand_id", "rank", "companion_id", "common_buyers", "similarity"])

    return find


def brand_companions(purchases: DataFrame, most: int = COMPANIONS) -> DataFrame:
    """For each brand the other brands whose buyers overlap most with its own, best first.

    The similarity is the share of common buyers among those of either brand;
    of equal ones the smaller id by code point comes first. A few users buy a
    large share of all brands, so pairs of brands grow with the square of the
    table. They are never exchanged: brands are dealt into parts, each part gets
    the list of brands of every user who bought one of its own, and only one
    brand's common buyers are held at a time.
    """
    parts = max(LEAST_PARTS, purchases.sparkSession.sparkContext.defaultParallelism)
    bought = purchases.where("brand_id IS NOT NULL AND user_id IS NOT NULL").select("brand_id", "user_id").distinct()
    sizes = bought.groupBy("brand_id").agg(F.count(F.lit(1)).alias("buyers"))
    users = (bought.join(sizes, "brand_id").groupBy("user_id").agg(F.collect_list(F.struct("brand_id", "buyers")).alias("bought"))
             .where(F.size("bought") > 1))
    part = F.transform("bought", lambda b: F.pmod(F.crc32(b["brand_id"]), F.lit(parts)).cast("int"))
    dealt = users.select(F.explode(F.array_distinct(part)).alias("part"), F.col("bought.brand_id").alias("brands"), "bought.buyers")
    return dealt.repartitionById(parts, "part").mapInArrow(
        _companions_in_part(parts, most), "brand_id string, rank int, companion_id string, common_buyers bigint, similarity double")
