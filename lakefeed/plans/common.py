"""Shared inputs of the query plans: topics, settings tables and run folders.

Every plan takes ``(spark, data_dir)`` where ``data_dir`` holds one Parquet
file per table (``<data_dir>/<name>.parquet``).  Plans that write tables do so
under the session's checkpoint folder (``spark.checkpoint.dir``), which on a
cluster is shared storage; each run takes a fresh sub-folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefeed.operators import canal, changes as chg, debezium
from lakefeed.sources.topics import dedupe_redeliveries, read_topic, with_position

DEBEZIUM_FEED = "debezium_feed"
CANAL_FEED = "canal_feed"
EVENT_FEED = "ad_event_feed"

# Message arrival slots that stand for batches when a topic export is replayed.
SLOT_SECONDS = 600
DAY_SECONDS = 86400
# The arrival instant that splits stored from incoming changes in merge plans:
# 2026-09-16T00:00:00Z as epoch seconds.
SPLIT_AT = 1789516800


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def messages(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """A topic export with redeliveries collapsed and position columns renamed."""
    return with_position(dedupe_redeliveries(read_topic(spark, table_path(data_dir, feed))))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; tables and checkpoints need a shared folder")
    return root.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of one plan."""
    return f"{checkpoint_root(spark)}/lakefeed-runs/{label}-{uuid.uuid4().hex[:12]}"


def debezium_decoded(spark: SparkSession, data_dir: str, fields: tuple[str, ...] = debezium.OPTIONAL_FIELDS) -> DataFrame:
    return debezium.decode(messages(spark, data_dir, DEBEZIUM_FEED), fields)


def canal_decoded(spark: SparkSession, data_dir: str, fields: tuple[str, ...] = canal.OPTIONAL_FIELDS) -> DataFrame:
    return canal.decode(messages(spark, data_dir, CANAL_FEED), fields)


def specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "table_specs")


def routed(spark: SparkSession, data_dir: str, feeds: tuple[str, ...] = ("debezium", "canal")) -> DataFrame:
    deb = debezium_decoded(spark, data_dir, fields=()) if "debezium" in feeds else None
    can = canal_decoded(spark, data_dir, fields=()) if "canal" in feeds else None
    return chg.route(chg.change_frame(deb, can), specs(spark, data_dir))


def written(spark: SparkSession, data_dir: str, feeds: tuple[str, ...] = ("debezium", "canal"),
            partitioned: bool = True) -> DataFrame:
    """Changes that reach the month-partitioned target tables."""
    return chg.written_changes(routed(spark, data_dir, feeds), partitioned)


def output_row(df: DataFrame) -> DataFrame:
    """Replace ``row`` by its non-null entries."""
    return df.withColumn("row", chg.non_null_row(F.col("row")))
