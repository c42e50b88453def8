"""Upsert tables in Spark's own bucketed layout.

Rows are partitioned by month and hashed by key into a fixed number of buckets,
which the catalog knows.  A merge shuffles the incoming rows into the same
buckets and combines them with the stored ones where those lie: the stored side
is never shuffled.  Only months that a batch touches are read and rewritten, and
merging a batch again gives the same rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefeed.operators.changes import non_null_row
from lakefeed.operators.merge import keep_latest
from lakefeed.sinks.catalog import check_own, literal, quote
from lakefeed.streaming.jobs import CdcReplication

ID = ("record_key", "year_month")
ORDER = ("ord", "msg_ts", "msg_partition", "msg_offset", "pos", "msg_topic")
COLUMNS = {"record_key": "string", "row": "map<string,string>", "op": "string", "ord": "string", "msg_ts": "timestamp", "msg_partition": "int",
           "msg_offset": "bigint", "pos": "int", "msg_topic": "string", "year_month": "string"}
OVERWRITE = "spark.sql.sources.partitionOverwriteMode"


@contextmanager
def overwriting_partitions(spark: SparkSession) -> Iterator[None]:
    """Let inserts replace only the partitions they bring; catalog tables take this from the session alone."""
    before = spark.conf.get(OVERWRITE)
    spark.conf.set(OVERWRITE, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(OVERWRITE, before)


class BucketedTable:
    """A catalog table ``database.name`` over ``path`` with ``buckets`` buckets by record key."""

    def __init__(self, spark: SparkSession, database: str, name: str, path: str, buckets: int):
        self.spark, self.buckets = spark, buckets
        self.full = f"{quote(database)}.{quote(name)}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)} LOCATION {literal(path + '.db')}")
        if not check_own(spark, database, name, path):
            columns = ", ".join(f"{c} {t}" for c, t in COLUMNS.items())
            spark.sql(f"CREATE TABLE {self.full} ({columns}) USING parquet PARTITIONED BY (year_month) "
                      f"CLUSTERED BY (record_key) SORTED BY (record_key) INTO {buckets} BUCKETS LOCATION {literal(path)}")

    def read(self) -> DataFrame:
        return self.spark.table(self.full)

    def merged(self, changes: DataFrame, months: list[str]) -> DataFrame:
        """The rows of some months with the changes applied: the greatest ordering value wins, then the later message."""
        new = changes.withColumn("row", non_null_row(F.col("row"))).select(*COLUMNS).repartition(self.buckets, "record_key")
        rows = keep_latest(self.read().where(F.col("year_month").isin(months)).unionByName(new), ID, ORDER)
        return rows.select(*COLUMNS)

    def merge(self, changes: DataFrame, months: list[str]) -> None:
        with overwriting_partitions(self.spark):
            self.merged(changes, months).write.mode("overwrite").insertInto(self.full)
        self.spark.catalog.refreshTable(self.full)


@dataclass
class BucketedReplication(CdcReplication):
    """Replicate into bucketed catalog tables ``<catalog>.<database>__<table>``, one after the other."""

    catalog: str = "lakefeed_buckets"
    buckets: int = 40
    concurrent: bool = False  # the tables share a session setting while they are written

    def bucketed(self, spec: dict) -> BucketedTable:
        return BucketedTable(self.spark, self.catalog, f"{spec['database_name']}__{spec['table_name']}", self.table_path(spec), self.buckets)

    def _write_one(self, written: DataFrame, spec: dict, columns: list[str], commits: list[int],
                   counts: dict[tuple, int], batch_id: int) -> None:
        rows = written.where(F.col("spec_id") == F.lit(spec["spec_id"]))
        self.bucketed(spec).merge(rows, sorted(month for month, in counts))
        if self.after_table_write is not None:
            self.after_table_write(batch_id, f"{spec['database_name']}.{spec['table_name']}")

    def read_tables(self) -> DataFrame | None:
        """Every table's rows as ``database_name, table_name, record_key, year_month, row`` and message position."""
        out = None
        for spec in self.specs:
            names = (F.lit(spec[c]).alias(c) for c in ("database_name", "table_name"))
            rows = self.bucketed(spec).read().select(*names, "record_key", "year_month", "row", "msg_topic", "msg_partition", "msg_offset", "pos", "op")
            out = rows if out is None else out.unionByName(rows)
        return out
