"""Reading log messages from files or from a Kafka subscription.

Every reader returns the message envelope (``schemas.ENVELOPE``): source
topic, partition and offset, producer time and the payload as text. A
message redelivered by the transport shares its source position with the
first delivery and is dropped by :func:`distinct_messages`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logpulse.schemas import ENVELOPE, MESSAGE_KEY

# Default intake cap, in messages per second per partition.
DEFAULT_RATE_PER_PARTITION = 5000

# Default intake cap of file streams, in bytes per core and trigger: enough work to outweigh what each batch costs by itself.
DEFAULT_BYTES_PER_CORE = 16 << 20


class EnvelopeError(ValueError):
    """Input whose columns or types do not match the message envelope."""


def check_envelope(schema: T.StructType) -> None:
    """Raise :class:`EnvelopeError` unless every envelope column is present with its type."""
    found = {f.name: f.dataType for f in schema.fields}
    problems = []
    for field in ENVELOPE.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    if problems:
        raise EnvelopeError("; ".join(problems))


# Formats whose files carry their own schema; it is checked against the envelope.
TYPED_FORMATS = ("parquet", "orc")


def read_message_files(spark: SparkSession, path: str, *, fmt: str = "parquet",
                       streaming: bool = False,
                       max_files_per_trigger: int | None = None,
                       max_bytes_per_trigger: int | None = None,
                       file_pattern: str | None = None) -> DataFrame:
    """Read message files (one file, a folder or a glob) with the envelope schema.

    For Parquet and ORC the file schema is checked against the envelope
    before reading, so a type mismatch fails the read instead of producing
    nulls; text formats such as JSON are parsed in fail-fast mode, so a row
    that does not fit the envelope fails the read. Streaming reads take a
    folder and pick files up in arrival order, at most ``max_files_per_trigger``
    or ``max_bytes_per_trigger`` at a time, and one at least. Without either, a
    trigger takes DEFAULT_BYTES_PER_CORE for each core, so that a backlog of any
    size is worked off in batches that the cluster can hold. ``file_pattern``
    limits either read to the matching file names.
    """
    def reader(base):
        base = base.format(fmt)
        if file_pattern:
            base = base.option("pathGlobFilter", file_pattern)
        if fmt not in TYPED_FORMATS:
            base = base.option("mode", "FAILFAST")
        return base

    if fmt in TYPED_FORMATS:
        found = reader(spark.read).load(path)
        check_envelope(found.schema)
        if not streaming:
            return spread_small_input(found.select(*ENVELOPE.names))
    if not streaming:
        return spread_small_input(reader(spark.read).schema(ENVELOPE).load(path))
    stream = reader(spark.readStream).schema(ENVELOPE)
    if max_files_per_trigger:
        return stream.option("maxFilesPerTrigger", str(max_files_per_trigger)).load(path)
    most = max_bytes_per_trigger or DEFAULT_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return stream.option("maxBytesPerTrigger", str(most)).load(path)


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread an input that arrives in fewer splits than the cluster has cores.

    A large table already arrives in many splits and is returned as is; a
    table of one or two row groups would otherwise keep every core but one
    idle through the per-line work. The spread is round-robin, not by
    message key: a message redelivered very many times must not put all its
    copies in one task. Removing copies later starts with a map-side partial
    aggregate, which collapses them inside every task first.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def kafka_options(bootstrap_servers: str, topics: list[str], *,
                  starting_offsets: str = "latest",
                  partitions: int = 1,
                  trigger_seconds: float = 1.0,
                  rate_per_partition: int = DEFAULT_RATE_PER_PARTITION,
                  extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options for Spark's Kafka source subscribing to a list of topics.

    With no committed progress the query starts at the newest records.
    Spark caps intake per trigger, over all partitions, so the per-partition
    rate is multiplied by the partition count and the trigger interval; give
    both as they are, or the cap is that of one partition and one second.
    """
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    options["maxOffsetsPerTrigger"] = str(max(1, int(rate_per_partition * partitions * trigger_seconds)))
    options.update(extra or {})
    return options


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka source rows (topic, partition, offset, timestamp, value) to the envelope."""
    return records.select(
        F.col("topic").alias("src_topic"),
        F.col("partition").cast("int").alias("src_partition"),
        F.col("offset").cast("bigint").alias("src_offset"),
        F.col("timestamp").cast("timestamp").alias("ts"),
        F.col("value").cast("string").alias("value"),
    )


def read_kafka_messages(spark: SparkSession, options: dict[str, str], *,
                        streaming: bool = True) -> DataFrame:
    """Subscribe to Kafka topics and return the message envelope."""
    reader = spark.readStream if streaming else spark.read
    return from_kafka_records(reader.format("kafka").options(**options).load())


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per source position of a table; redelivered copies are dropped.

    Copies of a message are identical rows, so a hash aggregate over all columns
    drops them. Streams leave out what they have taken before by
    :mod:`logpulse.streaming.seen`.
    """
    return messages.distinct()


def read_messages(spark: SparkSession, path: str, *, fmt: str = "parquet") -> DataFrame:
    """Read message files and drop redelivered copies."""
    return distinct_messages(read_message_files(spark, path, fmt=fmt))
