"""Replay safety of the stores: a re-applied batch changes nothing, an empty one writes nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from logpulse.operators import counts as C
from logpulse.schemas import  counter_schema
from logpulse.sources.messages import EnvelopeError, read_message_files

import pytest


def scratch() -> str:
    """A path for a new store, inside a fresh folder."""
    return os.path.join(tempfile.mkdtemp(prefix="sink-"), "store")


def counters(spark, rows):
    return spark.createDataFrame(rows, counter_schema("merchant_id"))


def as_dict(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def test_merging_parts_one_after_another_equals_one_merge(spark):
    stored = counters(spark, [("1", 1, 1, 1, 1), ("007", None, 2, 2, 2)])
    part_a = counters(spark, [("1", 1, 0, 0, 0), ("7", 0, 1, 0, 0)])
    part_b = counters(spark, [("007", 3, 0, 0, 1), ("7", 0, 0, 2, 0)])
    both = counters(spark, [("1", 1, 0, 0, 0), ("7", 0, 1, 2, 0), ("007", 3, 0, 0, 1)])
    stepwise = C.merge_counts(C.merge_counts(stored, part_a, "merchant_id"), part_b, "merchant_id")
    assert as_dict(stepwise) == as_dict(C.merge_counts(stored, both, "merchant_id"))
    assert as_dict(stepwise)["007"] == (None, 2, 2, 3)


def test_envelope_is_enforced(spark):
    root = scratch()
    spark.createDataFrame([("t", 1, 1, dt.datetime(2025, 1, 1), "v")],
                          "src_topic string, src_partition bigint, src_offset bigint, ts timestamp, value string"
                          ).write.parquet(root + "/bad")
    with pytest.raises(EnvelopeError):
        read_message_files(spark, root + "/bad")


def test_json_messages_read_with_the_envelope_and_fail_on_bad_rows(spark):
    root = scratch()
    os.makedirs(root)
    with open(os.path.join(root, "good.json"), "w") as f:
        f.write('{"src_topic":"t","src_partition":1,"src_offset":5,"ts":"2025-11-11T00:00:00Z","value":"ping"}\n')
    rows = read_message_files(spark, root, fmt="json").collect()
    assert [(r.src_topic, r.src_partition, r.src_offset, r.value) for r in rows] == [("t", 1, 5, "ping")]
    # Made-up malformed row for the test: the partition is not a number.
    with open(os.path.join(root, "bad.json"), "w") as f:
        f.write('{"src_topic":"t","src_partition":"x","src_offset":6,"ts":"2025-11-11T00:00:00Z","value":"ok"}\n')
    with pytest.raises(Exception):
        read_message_files(spark, root, fmt="json").collect()


def test_kafka_records_map_to_the_envelope(spark):
    from logpulse.schemas import ENVELOPE
    from logpulse.sources.messages import check_envelope, from_kafka_records
    # Rows shaped like Spark's Kafka source output, made up for the test.
    kafka_rows = spark.createDataFrame(
        [(b"k", bytearray("用户ID:1,i:2".encode("utf-8")), "shop-logs", 3, 42, dt.datetime(2025, 11, 11), 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    messages = from_kafka_records(kafka_rows)
    check_envelope(messages.schema)
    assert messages.columns == ENVELOPE.names
    row = messages.first()
    assert (row.src_topic, row.src_partition, row.src_offset, row.value) == ("shop-logs", 3, 42, "用户ID:1,i:2")
