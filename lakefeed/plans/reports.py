"""Plans over written changes: merges, skew, lateness and schema reports.

These plans compute from the decoded feeds with DataFrame operations.  The
merge plans apply two batches (arrivals before and after a split instant) to
real tables through :class:`CdcReplication`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefeed.functions.timecols import (
    ISO_UTC_SHAPE,
    SQL_SHAPE,
    month_from_iso_utc,
    month_from_sql_time,
    ten_minute_floor,
)
from lakefeed.operators import canal, changes as chg, debezium
from lakefeed.operators.merge import EVENT_TIME, LAST_WRITE, change_order, keep_latest, prior_max
from lakefeed.plans.common import (
    CANAL_FEED,
    DEBEZIUM_FEED,
    EVENT_FEED,
    canal_decoded,
    debezium_decoded,
    load,
    output_row,
    specs,
    written,
)
from lakefeed.plans.replication import UPSERT_COLUMNS, arrival_batches, debezium_replicate_global_key, new_job
from lakefeed.sinks.keyed_table import TableOptions

ID = ("database_name", "table_name", "record_key", "year_month")
SEQ = ("msg_ts", "msg_partition", "msg_offset", "pos")


def upsert_result(changes: DataFrame) -> DataFrame:
    """The event-time upsert of written changes: one row per id, greatest ord."""
    best = keep_latest(changes.select(*ID, "ord", *SEQ, "row"), ID, change_order(EVENT_TIME))
    return output_row(best)


def cdc_precombine_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest change per key and month when the whole feed is one batch."""
    best = upsert_result(written(spark, data_dir, ("debezium",)))
    return best.select(*ID, "row", "msg_partition", "msg_offset")


def _two_batch_merge(spark: SparkSession, data_dir: str, feed: str, options: TableOptions, label: str) -> DataFrame:
    job, _ = new_job(spark, data_dir, feed, options, label, slot_seconds=None)
    for batch_id, batch in enumerate(arrival_batches(spark, data_dir, feed)):
        job.process(batch, batch_id)
    return job.read_tables()


def upsert_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows (arrivals before the split) merged with later changes; greater ord wins."""
    opts = TableOptions(write_mode="upsert", conflict=EVENT_TIME)
    return _two_batch_merge(spark, data_dir, "debezium", opts, "merge-event-time").select(*UPSERT_COLUMNS)


def upsert_last_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`upsert_event_time`, but the incoming batch always wins."""
    opts = TableOptions(write_mode="upsert", conflict=LAST_WRITE)
    return _two_batch_merge(spark, data_dir, "debezium", opts, "merge-last-write").select(*UPSERT_COLUMNS)


def upsert_partition_scoped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canal merge that matches keys within their month only."""
    opts = TableOptions(write_mode="upsert", key_scope="partition")
    return _two_batch_merge(spark, data_dir, "canal", opts, "merge-partition-scoped").select(*UPSERT_COLUMNS)


def upsert_global_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys matched table-wide: an updated row moves to its new month."""
    opts = TableOptions(write_mode="upsert", key_scope="global")
    return _two_batch_merge(spark, data_dir, "debezium", opts, "merge-global-key").select(*UPSERT_COLUMNS)


def cdc_partition_scope_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys a partition-scoped upsert holds in more than one month."""
    ids = written(spark, data_dir).select(*ID).distinct()
    per_key = ids.groupBy("database_name", "table_name", "record_key").agg(
        F.sort_array(F.collect_list("year_month")).alias("months")
    )
    return per_key.where(F.size("months") >= 2).select(
        "database_name", "table_name", "record_key", F.size("months").cast("bigint").alias("n_months"), "months"
    )


def stale_updates(changes: DataFrame) -> DataFrame:
    """Written changes preceded (in message order) by a greater ordering value of the same row.

    Gives their message, row id and ``ord``, with ``newer_ord``, the greatest such
    earlier value; any value beats null.
    """
    chunked = changes.select(*ID, *SEQ, "ord").withColumn("_slot", ten_minute_floor(F.col("msg_ts")))
    scored = prior_max(chunked, list(ID), list(SEQ), "ord", "_slot")
    newer = F.col("prior_ord")
    stale = newer.isNotNull() & (F.col("ord").isNull() | (newer > F.col("ord")))
    return scored.where(stale).withColumn("newer_ord", newer)


def cdc_stale_update_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debezium changes that arrived after a newer version of the same row."""
    stale = stale_updates(written(spark, data_dir, ("debezium",)))
    return stale.select("msg_partition", "msg_offset", *ID, "ord", "newer_ord")


def canal_stale_update_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canal rows that arrived after a newer version of the same row.

    Message order includes the list position, so a later row of the same
    message counts as later.  These rows lose under event-time upsert.
    """
    stale = stale_updates(written(spark, data_dir, ("canal",)))
    return stale.select("msg_partition", "msg_offset", "pos", *ID, "ord", "newer_ord")


def cdc_deleted_keys_retained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose last change is a delete but whose rows remain in the target."""
    deb = debezium.row_images(debezium_decoded(spark, data_dir, fields=("before",)))
    can = chg.canal_changes(canal_decoded(spark, data_dir, fields=()))
    frame = deb.select(F.lit("debezium").alias("feed"), *chg.CHANGE_COLUMNS[1:]).unionByName(can)
    keyed = chg.record_key(chg.route(frame, specs(spark, data_dir))).where(F.col("key_reason").isNull())
    # a change that was rejected for its time never reached the table
    applied = chg.time_partition(keyed).where((F.col("op") == "delete") | F.col("year_month").isNotNull())
    # per month that holds a row of the key, and without a month for the key's deletes
    held = applied.withColumn("year_month", F.when(F.col("op") != "delete", F.col("year_month")))
    per_month = held.groupBy(*ID).agg(F.max(F.struct(*SEQ, "op")).alias("_last"))
    return per_month.groupBy("database_name", "table_name", "record_key").agg(
        F.max("_last").alias("_last"), F.count("year_month").alias("n_rows")
    ).where((F.col("_last.op") == "delete") & (F.col("n_rows") > 0)).select(
        "database_name", "table_name", "record_key", F.col("_last.msg_ts").alias("deleted_at"), "n_rows"
    )


def cdc_ingest_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and tail delay between a source change and its arrival, per table."""
    return _lag_quantiles(written(spark, data_dir, ("debezium",)), ISO_UTC_SHAPE, month_from_iso_utc)


def canal_ingest_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same for Canal tables, whose times carry no zone and are read as UTC."""
    return _lag_quantiles(written(spark, data_dir, ("canal",)), SQL_SHAPE, month_from_sql_time)


def _lag_quantiles(changes: DataFrame, shape: str, month_of: Callable[[Column], Column]) -> DataFrame:
    mt = F.element_at(F.col("row"), F.lit("modify_time"))
    source_time = F.make_timestamp(
        F.substring(mt, 1, 4).cast("int"), F.substring(mt, 6, 2).cast("int"), F.substring(mt, 9, 2).cast("int"),
        F.substring(mt, 12, 2).cast("int"), F.substring(mt, 15, 2).cast("int"),
        F.substring(mt, 18, 2).cast("decimal(16,6)"), F.lit("UTC"),
    )
    valid = mt.rlike(shape) & month_of(mt).isNotNull()
    lags = changes.where(valid).select(
        "database_name", "table_name",
        ((F.unix_micros("msg_ts") - F.unix_micros(source_time)) / 1e6).alias("lag"),
    )
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], 10000)
    return lags.groupBy("database_name", "table_name").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "database_name", "table_name", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
        F.col("_q")[2].alias("p99"),
    )


def cdc_distinct_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct keys per table and month (HyperLogLog++, 2% target error)."""
    return written(spark, data_dir).groupBy("database_name", "table_name", "year_month").agg(
        F.approx_count_distinct("record_key", rsd=0.02).alias("approx_keys")
    )


# Share of a table's changes from which a key is reported as hot.
HOT_SHARE = 0.01


def cdc_hot_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys carrying at least 1% of their table's changes.

    Per-key counts aggregate partially before the shuffle, so a hot key costs
    one row per map task.  The counts are kept, since the table totals read them
    a second time.
    """
    changes = written(spark, data_dir)
    per_key = changes.groupBy("database_name", "table_name", "record_key").agg(
        F.count(F.lit(1)).alias("approx_changes")).checkpoint()
    totals = per_key.groupBy("database_name", "table_name").agg(F.sum("approx_changes").alias("_n"))
    return per_key.join(totals, ["database_name", "table_name"]).where(
        F.col("approx_changes") >= F.col("_n") * F.lit(HOT_SHARE)
    ).select("database_name", "table_name", "record_key", "approx_changes")


def cdc_schema_evolve_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each column first reached each table, and final rows lacking it.

    One pass over the changes keeps, per row and set of columns, the first message
    and the columns that the newest version fills.
    """
    order = F.struct(*change_order(EVENT_TIME))
    shapes = written(spark, data_dir).withColumn("names", F.map_keys("row")).groupBy(*ID, "names").agg(
        F.min(F.struct(*SEQ)).alias("first"), F.max(order).alias("last"),
        F.max_by(F.map_keys(chg.non_null_row(F.col("row"))), order).alias("filled")).checkpoint()
    first = shapes.select("database_name", "table_name", "first", F.explode("names").alias("column_name")).groupBy(
        "database_name", "table_name", "column_name").agg(F.min("first")["msg_ts"].alias("first_seen"))
    final = shapes.groupBy(*ID).agg(F.max_by("filled", "last").alias("filled"))
    totals = final.groupBy("database_name", "table_name").agg(F.count(F.lit(1)).alias("_rows"))
    present = final.select("database_name", "table_name", F.explode("filled").alias("column_name")).groupBy(
        "database_name", "table_name", "column_name").agg(F.count(F.lit(1)).alias("_with"))
    return first.join(totals, ["database_name", "table_name"]).join(
        present, ["database_name", "table_name", "column_name"], "left"
    ).select("database_name", "table_name", "column_name", "first_seen",
             (F.col("_rows") - F.coalesce(F.col("_with"), F.lit(0))).alias("n_missing"))


def cdc_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined messages and rows per feed, reason and arrival day (UTC).

    Message-level rejects (unreadable payloads, missing op, source or table)
    and row-level rejects of listed tables (no key, bad time) side by side,
    so an operator sees what the quarantine holds without reading it.
    """
    deb, can = debezium_decoded(spark, data_dir, fields=()), canal_decoded(spark, data_dir, fields=())
    checked = chg.checked_changes(chg.route(chg.change_frame(deb, can), specs(spark, data_dir)))
    deb = debezium.rejects(deb).select(F.lit("debezium").alias("feed"), "reason", "msg_ts")
    can = canal.rejects(can).select(F.lit("canal").alias("feed"), "reason", "msg_ts")
    rows = checked.where(F.col("reject_reason").isNotNull()).select("feed", F.col("reject_reason").alias("reason"),
                                                                   "msg_ts")
    return deb.unionByName(can).unionByName(rows).groupBy(
        "feed", "reason", F.date_add(F.lit("1970-01-01").cast("date"),
                                     F.floor(F.unix_seconds("msg_ts") / 86400).cast("int")).alias("arrival_day")
    ).agg(F.count(F.lit(1)).alias("n")).select("feed", "reason", "arrival_day", "n")


def cdc_table_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How current each target table is: rows held, newest source change, last arrival.

    ``newest_change`` is the greatest valid ordering time among written
    changes (ISO UTC for Debezium, SQL time read as UTC for Canal);
    ``staleness_seconds`` is how long before the last arrival that change was
    made, a quick health figure for a replication.
    """
    changes = written(spark, data_dir)
    text = F.col("ord")
    iso = text.rlike(ISO_UTC_SHAPE) & month_from_iso_utc(text).isNotNull()
    sql = text.rlike(SQL_SHAPE) & month_from_sql_time(text).isNotNull()
    stamp = F.make_timestamp(
        F.substring(text, 1, 4).cast("int"), F.substring(text, 6, 2).cast("int"), F.substring(text, 9, 2).cast("int"),
        F.substring(text, 12, 2).cast("int"), F.substring(text, 15, 2).cast("int"),
        F.substring(text, 18, 2).cast("decimal(16,6)"), F.lit("UTC"),
    )
    source_time = F.when((F.col("feed") == "debezium") & iso, stamp).when((F.col("feed") == "canal") & sql, stamp)
    rows = changes.groupBy(*ID).agg(F.max(source_time).alias("newest_change"), F.max("msg_ts").alias("last_arrival"))
    return rows.groupBy("database_name", "table_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("newest_change").alias("newest_change"), F.max("last_arrival").alias("last_arrival")
    ).select(
        "database_name", "table_name", "n_rows", "newest_change", "last_arrival",
        (F.unix_seconds("last_arrival") - F.unix_seconds("newest_change")).alias("staleness_seconds"))


def retail_order_value_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and their exact value by the member's city and the order's status.

    Both tables come from the replication with table-wide keys, so every order
    counts once, however often it changed.
    """
    rows = debezium_replicate_global_key(spark, data_dir).where("database_name = 'retail_db'")
    value = lambda name: F.element_at("row", F.lit(name))
    members = rows.where("table_name = 'member'").select("record_key", value("city").alias("city"))
    orders = rows.where("table_name = 'purchase_order'").select(
        value("member_id").alias("record_key"), value("status").alias("status"), value("amount").alias("amount"))
    plain = F.when(F.col("amount").rlike(r"^-?[0-9]+(\.[0-9]{1,2})?$"), F.expr("try_cast(amount as decimal(28,2))"))
    return orders.join(members, "record_key", "left").groupBy("city", "status").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum(plain).cast("decimal(38,2)").alias("total_amount"))


def consumer_group_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each consumer group would start in each partition, and what waits there."""
    offsets = load(spark, data_dir, "consumer_offsets").select("group_id", "topic", "partition", "committed_offset")
    arrived = None
    for feed in (DEBEZIUM_FEED, CANAL_FEED, EVENT_FEED):
        rows = load(spark, data_dir, feed).select("topic", "partition", "offset", "timestamp")
        arrived = rows if arrived is None else arrived.unionByName(rows)
    arrived = arrived.groupBy("topic", "partition", "offset").agg(F.min("timestamp").alias("timestamp"))
    positions = offsets.groupBy("group_id", "topic", "partition").agg(F.max("committed_offset").alias("committed"))
    groups = positions.select("group_id", "topic").distinct()
    waiting = arrived.join(groups, "topic").join(positions, ["group_id", "topic", "partition"], "left")
    late = F.col("committed").isNull() | (F.col("offset") >= F.col("committed"))
    waiting = waiting.groupBy("group_id", "topic", "partition").agg(
        F.count_if(late).alias("n_waiting"), F.min(F.when(late, F.col("timestamp"))).alias("oldest_waiting"))
    return waiting.join(positions, ["group_id", "topic", "partition"], "full").select(
        "group_id", "topic", "partition", F.coalesce("committed", F.lit(-2)).cast("bigint").alias("start_offset"),
        F.coalesce("n_waiting", F.lit(0)).cast("bigint").alias("n_waiting"), "oldest_waiting")
