"""The normalized change frame shared by both change-feed dialects.

A change is ``(feed, msg_topic, msg_partition, msg_offset, msg_ts, pos,
database_name, table_name, op, row)`` where ``row`` is the row image as
``map<string,string>``.  Routing attaches the table spec; key and time checks
attach ``record_key``, ``ord`` and the month partition, and reject what
cannot be written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakefeed.functions.timecols import month_from_iso_utc, month_from_sql_time
from lakefeed.operators import canal, debezium

CHANGE_COLUMNS = (
    "feed", "msg_topic", "msg_partition", "msg_offset", "msg_ts", "pos", "database_name", "table_name", "op", "row",
)
SPEC_COLUMNS = (
    "spec_id", "feed", "database_name", "table_name", "record_key", "precombine_key",
    "partition_time_column", "partition_field",
)


def debezium_changes(decoded: DataFrame) -> DataFrame:
    return debezium.after_image(decoded).select(F.lit("debezium").alias("feed"), *CHANGE_COLUMNS[1:])


def canal_changes(decoded: DataFrame) -> DataFrame:
    return canal.explode_rows(decoded).select(F.lit("canal").alias("feed"), *CHANGE_COLUMNS[1:])


def change_frame(debezium_decoded: DataFrame | None, canal_decoded: DataFrame | None) -> DataFrame:
    """Union of both dialects' changes (Canal deletes included)."""
    parts = []
    if debezium_decoded is not None:
        parts.append(debezium_changes(debezium_decoded))
    if canal_decoded is not None:
        parts.append(canal_changes(canal_decoded))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_changes(decoded: DataFrame, feed: str) -> DataFrame:
    """All changes of one feed, deletes included, with ``source_time``: when the source made them, in epoch milliseconds.

    Needs Debezium's ``before`` and ``source``, or Canal's ``es``.  A time that is not a whole number is null.
    """
    if feed == "canal":
        found = canal.explode_rows(decoded.withColumn("source_time", F.col("es")), ("source_time",))
    else:
        text = F.col("source")["ts_ms"]
        timed = decoded.withColumn("source_time", F.when(text.rlike("^-?[0-9]+$"), text.try_cast("bigint")))
        found = debezium.row_images(timed, ("source_time",)).where(F.col("row").isNotNull())
    return found.select(F.lit(feed).alias("feed"), *CHANGE_COLUMNS[1:], "source_time")


def route(changes: DataFrame, specs: DataFrame, feed: str | None = None) -> DataFrame:
    """Changes of tables listed in the specs of their feed, with the spec attached.

    Matching is exact on feed, database and table name (case and white space
    matter); unlisted tables give nothing.
    """
    s = specs.select(*SPEC_COLUMNS)
    if feed is not None:
        s = s.where(F.col("feed") == F.lit(feed))
    s = s.withColumnsRenamed({
        "record_key": "spec_record_key",
        "precombine_key": "spec_precombine_key",
        "partition_time_column": "spec_time_column",
        "partition_field": "spec_partition_field",
    })
    return changes.join(s, ["feed", "database_name", "table_name"])


def drop_deletes(routed: DataFrame) -> DataFrame:
    """Keep inserts and upserts: a row deleted at the source stays in the target."""
    return routed.where(F.col("op").isin("insert", "upsert"))


def record_key(routed: DataFrame) -> DataFrame:
    """Attach ``record_key`` and ``key_reason``.

    A spec names one key column, or several separated by commas.  One column
    gives its text; several give the JSON list of their texts (never
    ``concat_ws``, which would skip a null part).  A key with a null or empty
    part is rejected as ``no_key``.
    """
    spec = F.col("spec_record_key")
    single = F.element_at(F.col("row"), F.trim(spec))
    parts = F.transform(F.split(spec, ","), lambda n: F.element_at(F.col("row"), F.trim(n)))
    several = spec.contains(",")  # most keys are one column, which needs no list
    absent = lambda v: v.isNull() | (v == F.lit(""))
    missing = F.when(several, F.exists(parts, absent)).otherwise(absent(single))
    return routed.withColumns({"record_key": F.when(several, F.to_json(parts)).otherwise(single),
                               "key_reason": F.when(missing, F.lit("no_key"))})


def time_partition(keyed: DataFrame) -> DataFrame:
    """Attach ``time_value`` and its ``year_month`` per the feed's time layout."""
    tv = F.element_at(F.col("row"), F.col("spec_time_column"))
    month = F.when(F.col("feed") == "debezium", month_from_iso_utc(tv)).otherwise(month_from_sql_time(tv))
    return keyed.withColumn("time_value", tv).withColumn("year_month", month)


def precombine_value(df: DataFrame) -> DataFrame:
    """Attach ``ord``: the ordering column's text (compared as text, null lowest)."""
    return df.withColumn("ord", F.element_at(F.col("row"), F.col("spec_precombine_key")))


def checked_changes(routed: DataFrame, partitioned: bool = True) -> DataFrame:
    """Inserts and upserts with key, month and ordering value, plus ``reject_reason``.

    ``reject_reason`` is ``no_key`` or ``bad_time`` (only when ``partitioned``).
    """
    df = precombine_value(time_partition(record_key(drop_deletes(routed))))
    reason = F.col("key_reason")
    if partitioned:
        reason = F.coalesce(reason, F.when(F.col("year_month").isNull(), F.lit("bad_time")))
    return df.withColumn("reject_reason", reason)


def checked_source_changes(routed: DataFrame) -> DataFrame:
    """Changes with their key, ordered by source time, plus ``reject_reason`` (``no_key`` or ``no_source_time``).

    A delete keeps its key only.
    """
    keyed = record_key(routed).withColumn("row", F.when(F.col("op") != "delete", F.col("row")))
    missing = F.when(F.col("source_time").isNull(), F.lit("no_source_time"))
    return keyed.withColumns({"ord": F.col("source_time"), "reject_reason": F.coalesce("key_reason", missing)})


def written_changes(routed: DataFrame, partitioned: bool = True) -> DataFrame:
    """Changes that reach a target table."""
    return checked_changes(routed, partitioned).where(F.col("reject_reason").isNull())


def non_null_row(row: Column) -> Column:
    """The row image without null values."""
    return F.map_filter(row, lambda k, v: v.isNotNull())


def row_image_json(row: Column) -> Column:
    """The row image as JSON text: every value a JSON string, nulls kept."""
    return F.to_json(row)


def column_names(written: DataFrame) -> DataFrame:
    """Union of field names per target table: one job for all tables.

    Names are compared exactly; the list is sorted by code point.
    """
    names = written.select("spec_id", "database_name", "table_name", F.explode(F.map_keys("row")).alias("name"))
    return names.groupBy("spec_id", "database_name", "table_name").agg(
        F.sort_array(F.collect_set("name")).alias("columns")
    )


def expand_columns(changes: DataFrame, columns: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Row images as top-level text columns; an absent field is null."""
    return changes.select(*keep, *(F.col("row")[c].alias(c) for c in columns))


def case_conflicts(names: DataFrame, reserved: tuple[str, ...] = ()) -> DataFrame:
    """Names per table that differ only in letter case (they cannot coexist).

    ``names`` has ``database_name, table_name, columns``; ``reserved`` are
    column names the engine adds to every table.
    """
    extra = F.array(*(F.lit(r) for r in reserved)) if reserved else F.array().cast("array<string>")
    exploded = names.select(
        "database_name", "table_name", F.explode(F.array_distinct(F.concat("columns", extra))).alias("name")
    )
    grouped = exploded.groupBy("database_name", "table_name", F.lower("name").alias("folded_name")).agg(
        F.sort_array(F.collect_set("name")).alias("names")
    )
    return grouped.where(F.size("names") >= 2)
