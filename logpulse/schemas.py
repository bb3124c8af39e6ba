"""Schemas of the message envelope and of the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

# One delivered message: source position, producer time and payload.
ENVELOPE = T.StructType([
    T.StructField("src_topic", T.StringType(), True),
    T.StructField("src_partition", T.IntegerType(), True),
    T.StructField("src_offset", T.LongType(), True),
    T.StructField("ts", T.TimestampType(), True),
    T.StructField("value", T.StringType(), True),
])

MESSAGE_KEY = ["src_topic", "src_partition", "src_offset"]
LINE_KEY = MESSAGE_KEY + ["line_no"]

COUNTER_COLUMNS = ["click", "add", "buy", "favor"]


def counter_schema(key: str) -> T.StructType:
    """All-time action counters keyed by a merchant or brand id."""
    return T.StructType(
        [T.StructField(key, T.StringType(), False)]
        + [T.StructField(c, T.LongType(), True) for c in COUNTER_COLUMNS]
    )


PEAK = T.StructType([
    T.StructField("my_key", T.StringType(), False),
    T.StructField("mom_most_tran", T.LongType(), True),
    T.StructField("time_start", T.StringType(), True),
    T.StructField("time_end", T.StringType(), True),
])

# Name of the purchase-peak record in the peak table.
PEAK_KEY = "mom_most_tran"

# One archived cell: row key, column family, column qualifier and value.
CELL = T.StructType([
    T.StructField("row_key", T.StringType(), False),
    T.StructField("family", T.StringType(), False),
    T.StructField("qualifier", T.StringType(), False),
    T.StructField("value", T.StringType(), True),
])

OUTCOME_COUNTS = T.StructType([
    T.StructField("outcome", T.StringType(), True),
    T.StructField("lines", T.LongType(), True),
])
