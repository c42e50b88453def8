"""Message topics: Kafka streams and Parquet exports with Kafka's columns.

A message is identified by ``(topic, partition, offset)``.  Every job keeps
``partition``, ``offset`` and the arrival ``timestamp`` next to the payload:
they order messages ("later message wins" ties) and make writes replay-safe.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# The columns Spark's Kafka reader produces.
KAFKA_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)

# Message order used for every tie-break: arrival, then partition, then offset.
ORDER_COLUMNS = ("msg_ts", "msg_partition", "msg_offset")


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """A bounded read of a topic export (a Parquet file or folder)."""
    return spark.read.schema(KAFKA_SCHEMA).parquet(path)


def _stream_path(path: str) -> str:
    # Spark's file stream source watches folders or globs.  A single exported
    # file is turned into a glob that matches exactly that file.
    if path.endswith(".parquet") and not os.path.isdir(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of a landing folder of topic exports.

    Files are taken in arrival order; ``max_files_per_trigger`` caps how many
    files one micro-batch takes.  The schema is fixed, never inferred.
    """
    reader = spark.readStream.schema(KAFKA_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(_stream_path(path))


def kafka_stream(
    spark: SparkSession,
    brokers: str,
    topics: str | list[str],
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int = 100_000_000,
) -> DataFrame:
    """Subscribe to Kafka topics; carry on past offsets lost to retention.

    ``starting_offsets`` is ``latest``, ``earliest`` or Kafka's JSON of
    per-partition offsets (see :func:`starting_offsets_json`).  Needs the
    Kafka connector on the classpath.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topics if isinstance(topics, str) else ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
        .option("failOnDataLoss", "false")
        .load()
    )


def dedupe_redeliveries(messages: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per ``(topic, partition, offset)``: redelivered copies collapse.

    Copies are equal in every column, so keeping any one is exact.  This is a
    hash shuffle on the message position, which spreads evenly whatever the
    payloads hold.  ``partitions`` sets how many tasks the batch is spread
    over, whatever the topic's partition count; the hash repartition on the
    position already satisfies the de-duplication, so it stays one shuffle.
    """
    if partitions:
        messages = messages.repartition(int(partitions), "topic", "partition", "offset")
    return messages.dropDuplicates(["topic", "partition", "offset"])


def with_position(messages: DataFrame) -> DataFrame:
    """Rename Kafka's position columns to the names every job carries."""
    return messages.withColumnsRenamed(
        {"topic": "msg_topic", "partition": "msg_partition", "offset": "msg_offset", "timestamp": "msg_ts"}
    )


def committed_positions(offsets: DataFrame, group_id: str) -> DataFrame:
    """A consumer group's committed next offsets, one row per topic partition."""
    return (
        offsets.where(F.col("group_id") == F.lit(group_id))
        .select("topic", "partition", "committed_offset")
        .dropDuplicates(["topic", "partition"])
    )


def from_committed(messages: DataFrame, offsets: DataFrame, group_id: str) -> DataFrame:
    """Messages at or after the group's committed offsets.

    A partition without a commit starts at its earliest offset.  The offsets
    side has one row per topic partition; it is broadcast after a size check.
    """
    start = committed_positions(offsets, group_id)
    joined = messages.join(start, ["topic", "partition"], "left")
    keep = F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset"))
    return joined.where(keep).drop("committed_offset")


def starting_offsets_json(offsets: DataFrame, group_id: str, partitions: dict[str, int]) -> str:
    """Kafka ``startingOffsets`` JSON for a group's commits.

    ``partitions`` gives the number of partitions of each topic.  The source
    wants every one of them listed; those without a commit get -2, the earliest
    offset.
    """
    rows = committed_positions(offsets, group_id).where(F.col("topic").isin(list(partitions))).collect()
    spec = {topic: {str(p): -2 for p in range(n)} for topic, n in partitions.items()}
    for r in rows:
        spec.setdefault(r["topic"], {})[str(r["partition"])] = int(r["committed_offset"])
    return json.dumps(spec, sort_keys=True)

