"""Structured Streaming jobs: change-feed replication and event loading.

Both jobs are ``foreachBatch`` functions over a stream with Kafka's columns.
Each micro-batch is decoded once and persisted; every target table is then
written from that one decoded frame (serially or from a thread pool, always
awaited), and only after all writes finish are the audit and the offset
ledger updated.

Commits.  A table applies changes in commit order.  By default the commit is
the micro-batch id.  ``commit_slot_seconds`` instead makes every arrival slot
of that length its own commit, so replaying a topic export in large
micro-batches gives the same tables as a live run with one batch per slot.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakefeed.functions.timecols import ten_minute_floor
from lakefeed.operators import canal, changes as chg, debezium, events
from lakefeed.sinks.fs import FileSystem
from lakefeed.sinks.keyed_table import BATCH, RESERVED, KeyedTable, SchemaConflict, TableOptions
from lakefeed.sources.topics import dedupe_redeliveries, with_position

CLOCK = "_lf_clock"

QUARANTINE_SCHEMA = (
    "feed string, msg_topic string, msg_partition int, msg_offset bigint, msg_ts timestamp, pos int, "
    "database_name string, table_name string, reason string, value string, _lf_batch bigint"
)
AUDIT_SCHEMA = "commit bigint, n_in bigint, n_kept bigint, n_rejected bigint, _lf_batch bigint"
LEDGER_SCHEMA = "group_id string, topic string, partition int, next_offset bigint, _lf_batch bigint"


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append a batch's rows under ``_lf_batch=<id>``; a replay overwrites them.

    The rebalance hint lets adaptive execution size the output files: a small
    audit row becomes one file, a flood of rejects spreads over many tasks.
    """
    (df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
       .hint("rebalance")
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(BATCH).parquet(path))


def read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    fs = FileSystem(spark, path)
    if not fs.list_dirs(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def finished_batch(spark: SparkSession, base: str, name: str, stream_id: str | None) -> int:
    """The last batch a job finished completely (every write, audit and ledger), or -1.

    Batch ids count from 0 again under a new checkpoint, so the mark belongs
    to one stream; another stream's mark is refused.
    """
    doc = FileSystem(spark, base).read_json(f"{base}/_lf_jobs/{name}.json")
    if doc is None:
        return -1
    if stream_id and doc.get("stream_id") and doc["stream_id"] != stream_id:
        raise RuntimeError(f"{base} belongs to stream {doc['stream_id']}, not {stream_id}")
    return int(doc["last_batch"])


def mark_finished(spark: SparkSession, base: str, name: str, batch_id: int, stream_id: str | None) -> None:
    fs = FileSystem(spark, base)
    fs.mkdirs(f"{base}/_lf_jobs")
    fs.write_json(f"{base}/_lf_jobs/{name}.json", {"last_batch": int(batch_id), "stream_id": stream_id})


def commit_column(batch_id: int, slot_seconds: int | None, ts: str = "msg_ts") -> Column:
    if slot_seconds:
        return F.floor(F.unix_seconds(F.col(ts)) / slot_seconds).cast("bigint")
    return F.lit(batch_id).cast("bigint")


class RejectedInput(ValueError):
    """Raised instead of quarantining, by jobs that must stop at input they can't write."""


def check_on_error(on_error: str) -> None:
    if on_error not in ("quarantine", "fail"):
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")


def stream_identity(spark: SparkSession, checkpoint: str, feed: str | None = None) -> str:
    """The stream's id, created at its first start and kept with its checkpoint.

    ``feed`` names what the stream reads; a checkpoint that another feed
    started is refused.
    """
    fs = FileSystem(spark, checkpoint)
    path = f"{checkpoint.rstrip('/')}/_lf_stream_id"
    text = fs.read_text(path)
    if text is None:
        text = f"{uuid.uuid4().hex} {feed or ''}"
        fs.mkdirs(checkpoint)
        fs.write_text(path, text)
    sid, _, owner = text.strip().partition(" ")
    if feed and owner and owner != feed:
        raise RuntimeError(f"{checkpoint} belongs to a stream of {owner}, not of {feed}")
    return sid


def recorded_start(spark: SparkSession, checkpoint: str, offsets: DataFrame, group_id: str) -> DataFrame:
    """Start positions of a new stream: recorded at first start, reused after.

    Returns ``topic, partition, committed_offset`` (one row per partition).
    """
    fs = FileSystem(spark, checkpoint)
    path = f"{checkpoint.rstrip('/')}/_lf_start_offsets.json"
    doc = fs.read_json(path)
    if doc is None:
        rows = (offsets.where(F.col("group_id") == F.lit(group_id))
                .select("topic", "partition", "committed_offset").dropDuplicates(["topic", "partition"]).collect())
        doc = [[r["topic"], int(r["partition"]), int(r["committed_offset"])] for r in rows]
        fs.mkdirs(checkpoint)
        fs.write_json(path, doc)
    return F.broadcast(spark.createDataFrame([tuple(d) for d in doc], "topic string, partition int, committed_offset bigint"))


def start_from(stream: DataFrame, start: DataFrame) -> DataFrame:
    """Messages at or after the recorded start; partitions without one start earliest."""
    joined = stream.join(start, ["topic", "partition"], "left")
    keep = F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset"))
    return joined.where(keep).drop("committed_offset")


def run_stream(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
               trigger_seconds: int | None = 300, available_now: bool = False,
               stamp_clock: Column | None = None) -> StreamingQuery:
    """Start ``process`` on every micro-batch.

    ``trigger_seconds`` of 0 runs batches back to back; ``available_now``
    drains what is there now and stops.  ``stamp_clock`` is evaluated on the
    stream itself, so the clock is recorded with the batch and a replay
    reuses it.
    """
    if stamp_clock is not None:
        stream = stream.withColumn(CLOCK, stamp_clock)
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{int(trigger_seconds)} seconds")
    return writer.start()


def drain(query: StreamingQuery) -> None:
    """Wait until a running stream has processed what is there now, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


@dataclass
class CdcReplication:
    """Replicate the listed tables of one change feed into keyed tables.

    ``specs`` are table-spec rows (dicts with ``spec_id, database_name,
    table_name, record_key, precombine_key, partition_time_column,
    partition_field``).  Each table is written at
    ``<base_path>/<database>/<table>``.  Rows without a usable key or time go
    to quarantine; ``on_error="fail"`` stops the batch before any write instead.
    """

    spark: SparkSession
    feed: str
    specs: list[dict]
    base_path: str
    options: TableOptions = field(default_factory=TableOptions)
    concurrent: bool = True
    commit_slot_seconds: int | None = None
    stream_id: str | None = None
    group_id: str | None = None
    register_catalog: bool = False
    partitions: int | None = None
    on_error: str = "quarantine"
    after_table_write: Callable[[int, str], None] | None = None

    def __post_init__(self):
        if self.feed not in ("debezium", "canal"):
            raise ValueError(f"unknown feed {self.feed!r}")
        check_on_error(self.on_error)
        self.base_path = self.base_path.rstrip("/")
        # Spark can't tell the size of a frame made from a list; this one is as small as the list.
        self._specs_df = F.broadcast(self.spark.createDataFrame(
            [tuple(s[c] for c in chg.SPEC_COLUMNS) for s in self.specs],
            "spec_id bigint, feed string, database_name string, table_name string, record_key string, "
            "precombine_key string, partition_time_column string, partition_field string",
        ))

    def table_path(self, spec: dict) -> str:
        return f"{self.base_path}/{spec['database_name']}/{spec['table_name']}"

    def table(self, spec: dict) -> KeyedTable:
        opts = self.options
        if opts.partition_by:
            opts = TableOptions(**{**opts.__dict__, "partition_by": (spec["partition_field"],)})
        return KeyedTable(self.spark, self.table_path(spec), opts)

    @property
    def quarantine_path(self) -> str:
        return f"{self.base_path}/_quarantine/{self.feed}"

    @property
    def audit_path(self) -> str:
        return f"{self.base_path}/_audit/{self.feed}"

    @property
    def ledger_path(self) -> str:
        return f"{self.base_path}/_ledger/{self.feed}"

    @property
    def writes_path(self) -> str:
        return f"{self.base_path}/_writes/{self.feed}"

    def decode(self, messages: DataFrame) -> DataFrame:
        """Decode only what replication uses (op, row images, table address)."""
        return (debezium.decode if self.feed == "debezium" else canal.decode)(messages, fields=())

    def changes(self, decoded: DataFrame) -> DataFrame:
        return chg.debezium_changes(decoded) if self.feed == "debezium" else chg.canal_changes(decoded)

    def checked(self, routed: DataFrame) -> DataFrame:
        """Changes to write, and those to reject with their ``reject_reason``."""
        return chg.checked_changes(routed, partitioned=bool(self.options.partition_by))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to every table; a finished batch delivered again is skipped."""
        if finished_batch(self.spark, self.base_path, self.feed, self.stream_id) >= batch_id:
            return
        self.apply(batch, batch_id)
        mark_finished(self.spark, self.base_path, self.feed, batch_id, self.stream_id)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch without marking it finished; tables that hold it already stay as they are."""
        msgs = with_position(dedupe_redeliveries(batch, self.partitions))
        decoded = self.decode(msgs).persist()
        try:
            self._process_decoded(msgs, decoded, batch_id)
        finally:
            decoded.unpersist()

    def _process_decoded(self, msgs: DataFrame, decoded: DataFrame, batch_id: int) -> None:
        slot = self.commit_slot_seconds
        routed = chg.route(self.changes(decoded), self._specs_df, self.feed)
        checked = self.checked(routed).withColumn("commit", commit_column(batch_id, slot)).persist()
        try:
            if self.on_error == "fail":
                order = ("msg_ts", "msg_partition", "msg_offset", "pos")
                bad = checked.where(F.col("reject_reason").isNotNull()).orderBy(*order).first()
                if bad is not None:
                    value = f" {bad['time_value']!r}" if bad["reject_reason"] == "bad_time" else ""
                    raise RejectedInput(f"{bad['database_name']}.{bad['table_name']}: {bad['reject_reason']}{value} at partition "
                                        f"{bad['msg_partition']}, offset {bad['msg_offset']}")
            written = checked.where(F.col("reject_reason").isNull())
            month = F.col("year_month") if self.options.partition_by else F.lit(None).cast("string")
            # One pass over the batch gives, per table and month, the row count,
            # the commits and the column names: the tables need nothing more.
            per_month = (
                written.select("spec_id", "commit", month.alias("month"), F.map_keys("row").alias("names"))
                .groupBy("spec_id", "month")
                .agg(F.count(F.lit(1)).alias("n"), F.collect_set("commit").alias("commits"),
                     F.array_distinct(F.flatten(F.collect_set("names"))).alias("names"))
                .collect()
            )
            by_spec = {s["spec_id"]: s for s in self.specs}
            summary: dict[int, tuple[set, set, dict]] = {}
            for r in per_month:
                names, commits, counts = summary.setdefault(r["spec_id"], (set(), set(), {}))
                names.update(r["names"])
                commits.update(r["commits"])
                counts[(r["month"],)] = r["n"]
            plan = [(by_spec[sid], sorted(names), sorted(commits), counts)
                    for sid, (names, commits, counts) in sorted(summary.items())]
            for spec, columns, _, _ in plan:
                self._check_names(spec, columns)
            self._quarantine(decoded, checked, batch_id)
            arrived = self._arrived(decoded, batch_id).persist()
            arrived.count()
            decoded.unpersist()  # leaves the memory to the merges, which need the checked changes only
            self._write_tables(written, plan, batch_id)
            self._audit(arrived, checked, batch_id)
            arrived.unpersist()
            append_batch(written.select("commit", "database_name", "table_name").distinct(),
                          self.writes_path, batch_id)
            if self.group_id:
                self._ledger(msgs, batch_id)
        finally:
            checked.unpersist()

    def _check_names(self, spec: dict, columns: list[str]) -> None:
        seen: dict[str, str] = {}
        for name in [*columns, *RESERVED]:
            other = seen.setdefault(name.lower(), name)
            if other != name:
                raise SchemaConflict(
                    f"{spec['database_name']}.{spec['table_name']}: columns {other!r} and {name!r} differ only in case"
                )

    def _write_one(self, written: DataFrame, spec: dict, columns: list[str], commits: list[int],
                   counts: dict[tuple, int], batch_id: int) -> None:
        rows = written.where(F.col("spec_id") == F.lit(spec["spec_id"]))
        if self.options.partition_by and spec["partition_field"] != "year_month":
            rows = rows.withColumnRenamed("year_month", spec["partition_field"])
        table = self.table(spec)
        months = sorted(counts) if self.options.partition_by else []
        table.write(rows, batch_id, columns, stream_id=self.stream_id, commits=commits,
                    partition_counts=counts if self.options.partition_by else {(): sum(counts.values())})
        if self.register_catalog:
            from lakefeed.sinks.catalog import register

            simple = (self.options.write_mode == "upsert" and self.options.table_type == "cow"
                      and self.options.key_scope == "partition" and not self.options.buckets)
            register(self.spark, table, spec["database_name"], spec["table_name"],
                     partitions=months if simple and self.options.partition_by else None,
                     database_location=f"{self.base_path}/_catalog/{spec['database_name']}.db")
        if self.after_table_write is not None:
            self.after_table_write(batch_id, f"{spec['database_name']}.{spec['table_name']}")

    def _write_tables(self, written: DataFrame, plan: list, batch_id: int) -> None:
        if not self.concurrent or len(plan) < 2:
            for spec, columns, commits, counts in plan:
                self._write_one(written, spec, columns, commits, counts, batch_id)
            return
        with ThreadPoolExecutor(max_workers=min(len(plan), 8)) as pool:
            futures = [pool.submit(self._write_one, written, s, c, k, m, batch_id) for s, c, k, m in plan]
            errors = [f.exception() for f in futures]
        failed = [e for e in errors if e is not None]
        if failed:
            raise failed[0]

    def _quarantine(self, decoded: DataFrame, checked: DataFrame, batch_id: int) -> None:
        msg_rejects = debezium.rejects(decoded) if self.feed == "debezium" else canal.rejects(decoded)
        bad_msgs = msg_rejects.select(
            F.lit(self.feed).alias("feed"), "msg_topic", "msg_partition", "msg_offset", "msg_ts", F.lit(None).cast("int").alias("pos"),
            F.lit(None).cast("string").alias("database_name"), F.lit(None).cast("string").alias("table_name"),
            "reason", "value",
        )
        bad_rows = checked.where(F.col("reject_reason").isNotNull()).select(
            "feed", "msg_topic", "msg_partition", "msg_offset", "msg_ts", "pos", "database_name", "table_name",
            F.col("reject_reason").alias("reason"), chg.row_image_json(F.col("row")).alias("value"),
        )
        append_batch(bad_msgs.unionByName(bad_rows), self.quarantine_path, batch_id)

    def _arrived(self, decoded: DataFrame, batch_id: int) -> DataFrame:
        """Per commit: messages in, and those rejected (one row per commit)."""
        commit = commit_column(batch_id, self.commit_slot_seconds).alias("commit")
        return decoded.groupBy(commit).agg(F.count(F.lit(1)).alias("i"), F.lit(0).cast("bigint").alias("k"), F.count("reason").alias("r"))

    def _audit(self, arrived: DataFrame, checked: DataFrame, batch_id: int) -> None:
        """Per commit: messages in, changes written, messages and rows rejected."""
        rows = checked.groupBy("commit").agg(
            F.lit(0).cast("bigint").alias("i"), F.count_if(F.col("reject_reason").isNull()).alias("k"), F.count("reject_reason").alias("r"))
        audit = arrived.unionByName(rows).groupBy("commit").agg(
            F.sum("i").alias("n_in"), F.sum("k").alias("n_kept"), F.sum("r").alias("n_rejected"))
        append_batch(audit, self.audit_path, batch_id)

    def _ledger(self, msgs: DataFrame, batch_id: int) -> None:
        ledger = msgs.groupBy(F.col("msg_topic").alias("topic"), F.col("msg_partition").alias("partition")).agg(
            (F.max("msg_offset") + 1).alias("next_offset")
        ).select(F.lit(self.group_id).alias("group_id"), "topic", "partition", "next_offset")
        append_batch(ledger, self.ledger_path, batch_id)

    # ------------------------------------------------------------ read back
    def read_tables(self) -> DataFrame | None:
        """Every target table's snapshot as ``database_name, table_name,
        record_key, <partition>, row`` (partition column omitted if none)."""
        from lakefeed.sinks.keyed_table import KEY, row_map

        out = None
        for spec in self.specs:
            table = self.table(spec)
            cols = table.meta().columns
            snap = row_map(table.snapshot(), cols)
            parts = [F.col(p).alias("year_month") for p in table.options.partition_by]
            df = snap.select(
                F.lit(spec["database_name"]).alias("database_name"),
                F.lit(spec["table_name"]).alias("table_name"),
                F.col(KEY).alias("record_key"), *parts, "row",
                F.col("_lf_topic").alias("msg_topic"), F.col("_lf_part").alias("msg_partition"),
                F.col("_lf_off").alias("msg_offset"), F.col("_lf_pos").alias("pos"), F.col("_lf_op").alias("op"),
            )
            out = df if out is None else out.unionByName(df)
        return out

    def read_quarantine(self) -> DataFrame:
        return read_appended(self.spark, self.quarantine_path, QUARANTINE_SCHEMA)

    def read_audit(self) -> DataFrame:
        """One row per commit, also where its messages came in several batches; ``_lf_batch`` is the last."""
        audit = read_appended(self.spark, self.audit_path, AUDIT_SCHEMA)
        return audit.groupBy("commit").agg(*(F.sum(c).alias(c) for c in ("n_in", "n_kept", "n_rejected")), F.max(BATCH).alias(BATCH))

    def read_writes(self) -> DataFrame:
        """One row per (commit, table) the job wrote."""
        return read_appended(self.spark, self.writes_path,
                             "commit bigint, database_name string, table_name string, _lf_batch bigint").drop(BATCH).distinct()

    def read_ledger(self) -> DataFrame:
        led = read_appended(self.spark, self.ledger_path, LEDGER_SCHEMA)
        return led.groupBy("group_id", "topic", "partition").agg(F.max("next_offset").alias("next_offset"))


@dataclass
class EventLoad:
    """Load JSON events of one shape into one table.

    The default layout partitions by ingest day and ten-minute slot of the
    batch clock (``logday``, ``hm``); any list of event fields can replace it.
    Events that can't be parsed go to quarantine; ``on_error="fail"`` stops
    the batch before any write instead.  Several topics can feed the table:
    ``topics`` lists those to take from the stream (all, if it is left out).
    """

    spark: SparkSession
    path: str
    schema: T.StructType
    options: TableOptions
    key: str = "mmid"
    ordering: str = "timestamp"
    commit_slot_seconds: int | None = None
    stream_id: str | None = None
    register_as: tuple[str, str] | None = None
    partitions: int | None = None
    topics: tuple[str, ...] | None = None
    on_error: str = "quarantine"
    after_write: Callable[[int], None] | None = None

    def __post_init__(self):
        check_on_error(self.on_error)
        self.path = self.path.rstrip("/")
        if self.options.fixed_schema is None:
            labels = [T.StructField(c, T.StringType()) for c in ("logday", "hm")]
            stored = T.StructType([*self.schema.fields, *labels])
            self.options = TableOptions(**{**self.options.__dict__, "fixed_schema": stored})
        self.table = KeyedTable(self.spark, f"{self.path}/table", self.options)

    @property
    def quarantine_path(self) -> str:
        return f"{self.path}/_quarantine"

    @property
    def intake_path(self) -> str:
        return f"{self.path}/_intake"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Load one micro-batch; a finished batch delivered again is skipped."""
        if finished_batch(self.spark, self.path, "events", self.stream_id) >= batch_id:
            return
        if self.topics is not None:
            batch = batch.where(F.col("topic").isin(list(self.topics)))
        msgs = with_position(dedupe_redeliveries(batch, self.partitions))
        parsed = events.parse(msgs, self.schema, self.key, carry=(CLOCK,)).persist()
        try:
            if self.on_error == "fail":
                bad = events.rejects(parsed).first()
                if bad is not None:
                    raise RejectedInput(f"event {bad['reason']} at partition {bad['msg_partition']}, offset {bad['msg_offset']}")
            append_batch(batch.agg(F.count(F.lit(1)).alias("n_in")), self.intake_path, batch_id)
            append_batch(events.rejects(parsed), self.quarantine_path, batch_id)
            rows = events.with_labels(events.accepted(parsed), F.col(CLOCK))
            staged = rows.withColumns({
                "record_key": F.col(self.key).cast("string"),
                "ord": F.col(self.ordering),
                "commit": commit_column(batch_id, self.commit_slot_seconds),
                "pos": F.lit(0),
                "op": F.lit("insert"),
            })
            # One pass gives the commits and the rows per table partition: the table needs nothing more.
            parts = [F.col(p).cast("string").alias(f"part{i}") for i, p in enumerate(self.options.partition_by)]
            found = staged.groupBy("commit", *parts).count().collect()
            if found:
                counts: dict[tuple, int] = {}
                for commit, *values, n in found:
                    counts[tuple(values)] = counts.get(tuple(values), 0) + n
                self.table.write(staged, batch_id, [f.name for f in self.schema.fields], stream_id=self.stream_id,
                                 commits=sorted({r[0] for r in found}), partition_counts=counts)
                if self.register_as:
                    from lakefeed.sinks.catalog import register

                    database, name = self.register_as
                    register(self.spark, self.table, database, name,
                             database_location=f"{self.path}/_catalog/{database}.db")
            if self.after_write is not None:
                self.after_write(batch_id)
        finally:
            parsed.unpersist()
        mark_finished(self.spark, self.path, "events", batch_id, self.stream_id)

    def clock(self) -> Column:
        """Slot start of arrival when replaying slots; else the batch's processing time."""
        if self.commit_slot_seconds:
            return ten_minute_floor(F.col("timestamp"))
        return F.current_timestamp()

    def read_table(self) -> DataFrame:
        snap = self.table.snapshot()
        return snap.withColumnsRenamed({"_lf_topic": "msg_topic", "_lf_part": "msg_partition", "_lf_off": "msg_offset"})

    def read_intake(self) -> DataFrame:
        """Messages taken in per micro-batch, before redeliveries collapse."""
        return read_appended(self.spark, self.intake_path, "n_in bigint, _lf_batch bigint")

    def read_quarantine(self) -> DataFrame:
        return read_appended(self.spark, self.quarantine_path,
                             "msg_topic string, msg_partition int, msg_offset bigint, msg_ts timestamp, reason string, value string, "
                             "_lf_batch bigint")


def specs_of(specs: DataFrame, feed: str) -> list[dict]:
    """Collect one feed's table specs (a small settings table) for the driver."""
    return [r.asDict() for r in specs.where(F.col("feed") == F.lit(feed)).orderBy("spec_id").collect()]
