"""Plans that run the replication job and read its tables back.

Each plan streams a topic export through :class:`CdcReplication` (file
source, ``availableNow``), writing real tables under a fresh run folder, and
returns the tables as read back.  Arrival slots of ten minutes stand for the
micro-batches of a live run (see ``commit_slot_seconds``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefeed.plans.common import (
    CANAL_FEED,
    DAY_SECONDS,
    DEBEZIUM_FEED,
    SLOT_SECONDS,
    SPLIT_AT,
    load,
    run_dir,
    specs,
    table_path,
)
from lakefeed.plans.events import event_batches
from lakefeed.sinks.catalog import registered_path
from lakefeed.sinks.keyed_table import TableOptions, row_map
from lakefeed.sources.topics import read_topic, topic_stream
from lakefeed.streaming.jobs import (
    CdcReplication,
    drain,
    recorded_start,
    run_stream,
    specs_of,
    start_from,
    stream_identity,
)

FEED_TABLE = {"debezium": DEBEZIUM_FEED, "canal": CANAL_FEED}
UPSERT = TableOptions(write_mode="upsert")
APPEND = TableOptions(write_mode="insert")
MERGE_ON_READ = TableOptions(write_mode="upsert", table_type="mor")
UPSERT_COLUMNS = ("database_name", "table_name", "record_key", "year_month", "row")
# Bucket count of the bucketed layouts (the documented example uses 40).
BUCKETS = 40


def new_job(spark: SparkSession, data_dir: str, feed: str, options: TableOptions, label: str,
            slot_seconds: int | None = SLOT_SECONDS, **kwargs) -> tuple[CdcReplication, str]:
    """A replication job writing under a fresh run folder, and its checkpoint folder."""
    base = run_dir(spark, label)
    job = CdcReplication(spark, feed, specs_of(specs(spark, data_dir), feed), f"{base}/tables", options,
                         commit_slot_seconds=slot_seconds, **kwargs)
    return job, f"{base}/checkpoint"


def stream_through(job: CdcReplication, data_dir: str, checkpoint: str,
                   start_group: str | None = None) -> None:
    """Run the job on the feed read as a stream until the export is drained."""
    spark = job.spark
    job.stream_id = stream_identity(spark, checkpoint, job.feed)
    stream = topic_stream(spark, table_path(data_dir, FEED_TABLE[job.feed]))
    if start_group:
        offsets = load(spark, data_dir, "consumer_offsets")
        stream = start_from(stream, recorded_start(spark, checkpoint, offsets, start_group))
    query = run_stream(stream, job.process, checkpoint, available_now=True)
    query.awaitTermination()


def replicate(spark: SparkSession, data_dir: str, feed: str, options: TableOptions, label: str,
              start_group: str | None = None, **kwargs) -> CdcReplication:
    """Run a replication over the whole feed read as a stream."""
    job, checkpoint = new_job(spark, data_dir, feed, options, label, **kwargs)
    stream_through(job, data_dir, checkpoint, start_group)
    return job


def upsert_rows(job: CdcReplication) -> DataFrame:
    """An upsert job's tables as (database, table, key, month, row)."""
    return job.read_tables().select(*UPSERT_COLUMNS)


def debezium_replicate_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed Debezium tables as month-partitioned copy-on-write upsert tables."""
    return upsert_rows(replicate(spark, data_dir, "debezium", UPSERT, "debezium-upsert"))


def canal_replicate_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed Canal tables as month-partitioned copy-on-write upsert tables."""
    return upsert_rows(replicate(spark, data_dir, "canal", UPSERT, "canal-upsert"))


def debezium_replicate_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default insert mode: every insert and update appended, duplicates kept."""
    job = replicate(spark, data_dir, "debezium", APPEND, "debezium-append")
    return job.read_tables().select("database_name", "table_name", "msg_partition", "msg_offset", "op",
                                    "record_key", "year_month", "row")


def canal_replicate_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default insert mode for Canal: every insert and update row appended."""
    job = replicate(spark, data_dir, "canal", APPEND, "canal-append")
    return job.read_tables().select("database_name", "table_name", "msg_partition", "msg_offset", "pos", "op",
                                    "record_key", "year_month", "row")


def debezium_replicate_merge_on_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge-on-read tables read through their merged snapshot."""
    return upsert_rows(replicate(spark, data_dir, "debezium", MERGE_ON_READ, "debezium-mor"))


def canal_replicate_merge_on_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canal merge-on-read tables read through their merged snapshot."""
    return upsert_rows(replicate(spark, data_dir, "canal", MERGE_ON_READ, "canal-mor"))


def debezium_replicate_global_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpartitioned merge-on-read tables keyed table-wide, written concurrently."""
    opts = TableOptions(partition_by=(), write_mode="upsert", key_scope="global", table_type="mor")
    job = replicate(spark, data_dir, "debezium", opts, "debezium-global", concurrent=True)
    return job.read_tables().select("database_name", "table_name", "record_key", "row")


def debezium_replicate_bucketed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables hashed into key buckets; the rows equal the plain upsert tables."""
    opts = TableOptions(write_mode="upsert", buckets=BUCKETS)
    return upsert_rows(replicate(spark, data_dir, "debezium", opts, "debezium-bucketed"))


def upsert_unpartitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canal tables with a table-wide key and no partition folders."""
    opts = TableOptions(partition_by=(), write_mode="upsert", key_scope="global")
    job = replicate(spark, data_dir, "canal", opts, "canal-unpartitioned")
    return job.read_tables().select("database_name", "table_name", "record_key", "row")


def sink_copy_on_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy-on-write upsert: each batch rewrites only the partitions it touches."""
    return upsert_rows(replicate(spark, data_dir, "debezium", UPSERT, "debezium-cow"))


def sink_merge_on_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge-on-read upsert: batches append to a change log; reads merge it with the base."""
    return upsert_rows(replicate(spark, data_dir, "debezium", MERGE_ON_READ, "debezium-mor-sink"))


def arrival_batches(spark: SparkSession, data_dir: str, feed: str) -> list[DataFrame]:
    """The feed cut into two batches: arrivals before the split instant, and the rest."""
    messages = read_topic(spark, table_path(data_dir, FEED_TABLE[feed]))
    split = F.timestamp_seconds(F.lit(SPLIT_AT))
    return [messages.where(F.col("timestamp") < split), messages.where(F.col("timestamp") >= split)]


def _replayed(spark: SparkSession, data_dir: str, feed: str, options: TableOptions, label: str) -> CdcReplication:
    """Deliver each batch twice, as after a stop between its last write and its finish mark."""
    job, _ = new_job(spark, data_dir, feed, options, label)
    for batch_id, batch in enumerate(arrival_batches(spark, data_dir, feed)):
        job.apply(batch, batch_id)
        job.process(batch, batch_id)
    return job


def sink_insert_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append-only Canal tables; replaying a batch adds nothing."""
    job = _replayed(spark, data_dir, "canal", APPEND, "canal-append-replay")
    return job.read_tables().select("database_name", "table_name", "msg_partition", "msg_offset", "pos",
                                    "record_key", "year_month", "row")


def cdc_replay_same_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feeds upserted with every batch delivered twice; the tables as read back."""
    out = None
    for feed in ("debezium", "canal"):
        job = _replayed(spark, data_dir, feed, UPSERT, f"{feed}-replay")
        rows = upsert_rows(job).select(F.lit(feed).alias("feed"), *UPSERT_COLUMNS)
        out = rows if out is None else out.unionByName(rows)
    return out


def sink_multi_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feed written to every listed table concurrently, all writes awaited."""
    job = replicate(spark, data_dir, "debezium", UPSERT, "debezium-multi", concurrent=True)
    rows = job.read_tables()
    return rows.groupBy("database_name", "table_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("year_month").alias("n_partitions")
    ).select("database_name", "table_name", F.concat_ws("/", "database_name", "table_name").alias("path"),
             "n_rows", "n_partitions")


def drop_own_tables(spark: SparkSession, data_dir: str) -> None:
    """Drop catalog entries of the listed tables that earlier runs of these plans left; refuse any other table."""
    for spec in specs(spark, data_dir).collect():
        for name in (spec["table_name"], f"{spec['table_name']}__base", f"{spec['table_name']}__log"):
            full, path = f"`{spec['database_name']}`.`{name}`", registered_path(spark, spec["database_name"], name)
            if path is None:
                continue
            if "/lakefeed-runs/" not in path:
                raise RuntimeError(f"the catalog already holds a table {full} that this library did not make")
            spark.sql(f"DROP {'VIEW' if spark.catalog.getTable(full).tableType == 'VIEW' else 'TABLE'} {full}")


def catalog_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register every written table in the session catalog, then query it by name."""
    drop_own_tables(spark, data_dir)
    for feed in ("debezium", "canal"):
        replicate(spark, data_dir, feed, UPSERT, f"{feed}-catalog", register_catalog=True)
    out = None
    for feed in ("debezium", "canal"):
        for spec in specs_of(specs(spark, data_dir), feed):
            full = f"{spec['database_name']}.{spec['table_name']}"
            if not spark.catalog.tableExists(full):
                continue
            t = spark.table(full)
            part = spec["partition_field"]
            stats = t.agg(F.countDistinct(part).alias("n_partitions"), F.count(F.lit(1)).alias("n_rows"))
            row = stats.select(
                F.lit(spec["database_name"]).alias("database_name"), F.lit(spec["table_name"]).alias("table_name"),
                F.lit(full).alias("catalog_name"), F.lit(len(t.columns)).cast("bigint").alias("n_columns"),
                "n_partitions", "n_rows",
            )
            out = row if out is None else out.unionByName(row)
    return out


def catalog_merge_on_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge-on-read tables read by their catalog names, with changes still waiting for compaction."""
    drop_own_tables(spark, data_dir)
    out = None
    for feed in ("debezium", "canal"):
        job = replicate(spark, data_dir, feed, MERGE_ON_READ, f"{feed}-catalog-mor", slot_seconds=DAY_SECONDS, register_catalog=True)
        for spec in job.specs:
            if not job.table(spec).meta().commits:
                continue
            rows = spark.table(f"`{spec['database_name']}`.`{spec['table_name']}`")
            part = spec["partition_field"]
            named = row_map(rows, [c for c in rows.columns if c != part]).select(
                F.lit(spec["database_name"]).alias("database_name"), F.lit(spec["table_name"]).alias("table_name"),
                F.col(spec["record_key"]).alias("record_key"), F.col(part).alias("year_month"), "row")
            out = named if out is None else out.unionByName(named)
    return out


def _start_from_committed(spark: SparkSession, data_dir: str, feed: str, group: str) -> DataFrame:
    return upsert_rows(replicate(spark, data_dir, feed, UPSERT, f"{feed}-committed", start_group=group))


def debezium_start_from_committed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debezium upsert tables fed from the group's committed offsets on."""
    return _start_from_committed(spark, data_dir, "debezium", "retail-cdc-g1")


def canal_start_from_committed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canal upsert tables fed from the group's committed offsets on."""
    return _start_from_committed(spark, data_dir, "canal", "ledger-cdc-g1")


# DuckDB SQL stating the same result: where the consumer group stands after reading the
# whole Debezium feed from the earliest offsets.
STREAM_OFFSET_LEDGER_SQL = """
SELECT 'retail-cdc-g1' AS group_id, topic, "partition", max("offset") + 1 AS next_offset
FROM debezium_feed GROUP BY topic, "partition"
"""


def stream_offset_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the consumer group has read each partition, kept as a table."""
    job = replicate(spark, data_dir, "debezium", UPSERT, "debezium-ledger", group_id="retail-cdc-g1")
    return job.read_ledger()


def stream_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival slot: messages taken in, changes written and items rejected."""
    job = replicate(spark, data_dir, "debezium", UPSERT, "debezium-audit")
    return job.read_audit().select(
        F.timestamp_seconds(F.col("commit") * SLOT_SECONDS).alias("batch_start"), "n_in", "n_kept", "n_rejected"
    )


def stream_skip_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (slot, table) writes the job performed: only tables that received changes."""
    job = replicate(spark, data_dir, "debezium", UPSERT, "debezium-skip-empty")
    return job.read_writes().select(
        F.timestamp_seconds(F.col("commit") * SLOT_SECONDS).alias("batch_start"), "database_name", "table_name"
    )


def stream_micro_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three feeds in batches run back to back until they are drained; one audit row per batch."""
    out = event_batches(spark, data_dir)
    for feed, table in FEED_TABLE.items():
        job, checkpoint = new_job(spark, data_dir, feed, UPSERT, f"{feed}-micro-batch", slot_seconds=None)
        job.stream_id = stream_identity(spark, checkpoint, feed)
        drain(run_stream(topic_stream(spark, table_path(data_dir, table)), job.process, checkpoint, trigger_seconds=0))
        out = out.unionByName(job.read_audit().select(
            F.lit(feed).alias("feed"), F.col("_lf_batch").alias("batch_id"), "n_in", "n_kept", "n_rejected"))
    return out


def table_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit and compaction counts of merge-on-read tables after the whole feed."""
    job = replicate(spark, data_dir, "debezium", MERGE_ON_READ, "debezium-compact")
    rows = []
    for spec in job.specs:
        meta = job.table(spec).meta()
        if meta.commits:
            rows.append((spec["database_name"], spec["table_name"], meta.commits, meta.compactions,
                         meta.n_pending))
    return spark.createDataFrame(rows, "database_name string, table_name string, n_commits bigint, "
                                       "n_compactions bigint, n_pending bigint")


def _daily_mor(spark: SparkSession, data_dir: str, label: str) -> CdcReplication:
    return replicate(spark, data_dir, "debezium", MERGE_ON_READ, label, slot_seconds=DAY_SECONDS)


def table_retain_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change-log rows left after compaction and retention of all but 2 commits."""
    job = _daily_mor(spark, data_dir, "debezium-retain")
    out = None
    for spec in job.specs:
        table = job.table(spec)
        if not table.meta().commits:
            continue
        table.compact(force=True)
        table.retain(keep=2)
        log = table.read_log().select(
            F.lit(spec["database_name"]).alias("database_name"), F.lit(spec["table_name"]).alias("table_name"),
            F.col("_lf_key").alias("record_key"), F.col(spec["partition_field"]).alias("year_month"),
            F.col("_lf_part").alias("msg_partition"), F.col("_lf_off").alias("msg_offset"),
        )
        out = log if out is None else out.unionByName(log)
    return out


def mor_snapshot_as_of_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each table as it stood after its next-to-last daily commit."""
    job = _daily_mor(spark, data_dir, "debezium-as-of")
    out = None
    for spec in job.specs:
        table = job.table(spec)
        meta = table.meta()
        if meta.commits < 2:
            continue
        commits = sorted(r[0] for r in table.read_log().select("_lf_commit").distinct().collect())
        snap = row_map(table.snapshot(as_of_commit=commits[-2]), meta.columns).select(
            F.lit(spec["database_name"]).alias("database_name"), F.lit(spec["table_name"]).alias("table_name"),
            F.col("_lf_key").alias("record_key"), F.col(spec["partition_field"]).alias("year_month"), "row",
            F.timestamp_seconds(F.lit(commits[-2] * DAY_SECONDS)).alias("as_of_day"),
        )
        out = snap if out is None else out.unionByName(snap)
    return out


def debezium_replicate_auto_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each table as its last two daily commits left it, with older history cleaned away by the job."""
    options = TableOptions(write_mode="upsert", table_type="mor", compact_every=1, keep_commits=2)
    job = replicate(spark, data_dir, "debezium", options, "debezium-clean", slot_seconds=DAY_SECONDS)
    out = None
    for spec in job.specs:
        table = job.table(spec)
        for commit in table.meta().slots[-2:]:
            snap = row_map(table.snapshot(as_of_commit=commit), table.meta().columns).select(
                F.lit(spec["database_name"]).alias("database_name"), F.lit(spec["table_name"]).alias("table_name"),
                F.date_add(F.lit("1970-01-01").cast("date"), commit).alias("commit_day"),
                F.col("_lf_key").alias("record_key"), F.col(spec["partition_field"]).alias("year_month"), "row")
            out = snap if out is None else out.unionByName(snap)
    return out


class InjectedStop(RuntimeError):
    """Raised by the restart plans to stop a run in the middle of a batch."""


def _restart(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Stop after the first table write of the first batch, then restart."""
    job, checkpoint = new_job(spark, data_dir, feed, UPSERT, f"{feed}-restart")
    state = {"stopped": False}

    def stop_once(batch_id: int, table: str) -> None:
        if not state["stopped"]:
            state["stopped"] = True
            raise InjectedStop(f"stopped after writing {table} in batch {batch_id}")

    job.after_table_write = stop_once
    try:
        stream_through(job, data_dir, checkpoint)
    except Exception as err:
        if "stopped after writing" not in str(err):
            raise
    job.after_table_write = None
    stream_through(job, data_dir, checkpoint)
    return upsert_rows(job)


def debezium_restart_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debezium upsert tables after a stop inside the first batch and a restart."""
    return _restart(spark, data_dir, "debezium")


def canal_restart_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canal upsert tables after a stop inside the first batch and a restart."""
    return _restart(spark, data_dir, "canal")

