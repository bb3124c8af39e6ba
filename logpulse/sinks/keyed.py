"""Tables kept in buckets of their key, so that looking up new keys leaves the stored rows where they are.

An archive or a counter table grows for years, and each run brings little in
comparison. In a plain table every run would have to exchange all stored keys
to find those it has too. Here rows were dealt out by key when they were
written; a join by that key only exchanges what is new. Tables live in the
session's catalog and warehouse. A table has as many buckets as the session
had shuffle partitions when it was made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.operators.counts import typed_counts
from logpulse.schemas import COUNTER_COLUMNS


def _save(rows: DataFrame, name: str, key: str, buckets: int, mode: str) -> None:
    """Write rows that are dealt out into ``buckets`` by key: each task has a whole bucket, and so writes one file."""
    (rows.write.mode(mode).format("parquet").option("compression", "zstd")
     .bucketBy(buckets, key).sortBy(key).saveAsTable(name))


def _buckets(spark: SparkSession, name: str) -> int:
    details = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    return int(details["Num Buckets"])


def create_keyed_table(rows: DataFrame, name: str, key: str) -> None:
    """Start the table ``name`` from existing rows, which are dealt out by ``key`` this once."""
    buckets = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    _save(rows.repartition(buckets, key), name, key, buckets, "errorifexists")


def absent_rows(rows: DataFrame, name: str, key: str) -> DataFrame:
    """The rows whose key the table does not hold."""
    stored = rows.sparkSession.table(name).select(key)
    return rows.join(stored.hint("merge"), key, "left_anti")


def append_absent_rows(rows: DataFrame, name: str, key: str) -> None:
    """Append the rows whose key the table does not hold; running again appends nothing.

    Copies of a row are added once. New rows are dealt out by key once, for the
    removal of copies, the comparison and the write alike.
    """
    buckets = _buckets(rows.sparkSession, name)
    _save(absent_rows(rows.repartition(buckets, key).distinct(), name, key), name, key, buckets, "append")


def merged_with_keyed_counts(delta: DataFrame, name: str, key: str) -> DataFrame:
    """Stored counters plus new ones, as :func:`logpulse.operators.counts.merge_counts` gives them.

    Both sides have each key once. Saved as a new table, the result is in its buckets already.
    """
    new = typed_counts(delta, key).select(key, F.struct(*COUNTER_COLUMNS).alias("new"))
    stored = typed_counts(delta.sparkSession.table(name), key).select(key, F.struct(*COUNTER_COLUMNS).alias("old"))
    none = F.struct(*[F.lit(0).cast("bigint").alias(c) for c in COUNTER_COLUMNS])
    both = stored.hint("merge").join(new, key, "full_outer")
    old, new = F.coalesce("old", none), F.coalesce("new", none)
    return both.select(key, *[(old[c] + new[c]).alias(c) for c in COUNTER_COLUMNS])
