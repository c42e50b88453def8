"""Plans over decoded change feeds: envelopes, rejects, routing, keys, months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefeed.operators import canal, changes as chg, debezium
from lakefeed.plans.common import (
    canal_decoded,
    debezium_decoded,
    routed,
    run_dir,
    written,
)
from lakefeed.sinks.keyed_table import RESERVED
from lakefeed.streaming.jobs import QUARANTINE_SCHEMA, append_batch, read_appended


def _quarantined(spark: SparkSession, rejects: DataFrame, feed: str) -> DataFrame:
    """Write rejects to a quarantine table and return them as read back."""
    path = f"{run_dir(spark, f'quarantine-{feed}')}/_quarantine/{feed}"
    rows = rejects.select(
        F.lit(feed).alias("feed"), "msg_topic", "msg_partition", "msg_offset", "msg_ts", F.lit(None).cast("int").alias("pos"),
        F.lit(None).cast("string").alias("database_name"), F.lit(None).cast("string").alias("table_name"),
        "reason", "value",
    )
    append_batch(rows, path, 0)
    return read_appended(spark, path, QUARANTINE_SCHEMA).select("msg_partition", "msg_offset", "reason", "value")


def debezium_decode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six envelope fields of every parsable Debezium message."""
    return debezium.envelopes(debezium_decoded(spark, data_dir))


def debezium_reject_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debezium messages that cannot be processed, quarantined with one reason each."""
    return _quarantined(spark, debezium.rejects(debezium_decoded(spark, data_dir)), "debezium")


def debezium_change_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid Debezium messages that carry a row to write (c, r, u with an after object)."""
    return debezium.change_filter(debezium_decoded(spark, data_dir)).select("msg_partition", "msg_offset", "op")


def debezium_op_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid Debezium message with its raw op and common operation name."""
    return debezium.valid(debezium_decoded(spark, data_dir)).select(
        "msg_partition", "msg_offset", F.col("op").alias("raw_op"), debezium.normalize_op(F.col("op")).alias("op")
    )


def debezium_after_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized Debezium changes: source database and table, operation, after image."""
    return debezium.after_image(debezium_decoded(spark, data_dir)).select(
        "msg_partition", "msg_offset", "database_name", "table_name", "op", "row"
    )


def canal_decode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirteen envelope fields of every parsable Canal message."""
    return canal.envelopes(canal_decoded(spark, data_dir))


def canal_reject_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canal messages that cannot be processed, quarantined with one reason each."""
    return _quarantined(spark, canal.rejects(canal_decoded(spark, data_dir)), "canal")


def canal_dml_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canal messages that are row changes (no DDL, heartbeats or unknown types)."""
    return canal.dml_filter(canal_decoded(spark, data_dir)).select("msg_partition", "msg_offset", "type")


def canal_op_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canal row-change messages with their common operation name."""
    return canal.dml_filter(canal_decoded(spark, data_dir)).select(
        "msg_partition", "msg_offset", "type", canal.normalize_op(F.col("type")).alias("op")
    )


def canal_explode_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One normalized change per row of each kept Canal message, with its list position."""
    return canal.explode_rows(canal_decoded(spark, data_dir)).select(
        "msg_partition", "msg_offset", "pos", "database_name", "table_name", "op", "row"
    )


def cdc_change_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both dialects in one change frame (Canal deletes included)."""
    frame = chg.change_frame(debezium_decoded(spark, data_dir), canal_decoded(spark, data_dir))
    return frame.select("feed", "msg_partition", "msg_offset", "pos", "database_name", "table_name", "op", "row")


def cdc_row_image_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every normalized change with its row image as JSON text, nulls kept."""
    frame = chg.change_frame(debezium_decoded(spark, data_dir), canal_decoded(spark, data_dir))
    return frame.select("feed", "msg_partition", "msg_offset", "pos", "database_name", "table_name", "op",
                        chg.row_image_json(F.col("row")).alias("json"))


def cdc_route_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of tables listed in their feed's specs, with the matching spec id."""
    return routed(spark, data_dir).select("feed", "msg_partition", "msg_offset", "pos", "spec_id", "op", "row")


def cdc_drop_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed changes without deletes: rows deleted at the source stay in the target."""
    return chg.drop_deletes(routed(spark, data_dir)).select(
        "feed", "msg_partition", "msg_offset", "pos", "spec_id", "op"
    )


def cdc_record_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed inserts and upserts with their record key text and a no_key flag."""
    keyed = chg.record_key(chg.drop_deletes(routed(spark, data_dir)))
    return keyed.select("feed", "msg_partition", "msg_offset", "pos", "spec_id", "record_key",
                        F.col("key_reason").alias("reason"))


def partition_month_iso_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """yyyyMM of each routed Debezium change's ISO UTC time column (null if invalid)."""
    df = chg.time_partition(chg.drop_deletes(routed(spark, data_dir, ("debezium",))))
    return df.select("msg_partition", "msg_offset", "time_value", "year_month")


def partition_month_sql_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """yyyyMM of each routed Canal change's SQL time column (null if invalid)."""
    df = chg.time_partition(chg.drop_deletes(routed(spark, data_dir, ("canal",))))
    return df.select("msg_partition", "msg_offset", "pos", "time_value", "year_month")


def cdc_expand_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product table's images as top-level text columns, one per name seen.

    The column list is derived from the data (one small aggregate), then the
    images are expanded in one projection.
    """
    product = chg.drop_deletes(routed(spark, data_dir, ("debezium",))).where(
        (F.col("database_name") == "retail_db") & (F.col("table_name") == "product")
    )
    names = product.select(F.explode(F.map_keys("row")).alias("n")).distinct().collect()
    first = ["pid", "pname", "pprice", "description", "create_time", "modify_time"]
    seen = {r["n"] for r in names}
    columns = [c for c in first if c in seen] + sorted(seen - set(first))
    return chg.expand_columns(product, columns, keep=("msg_partition", "msg_offset"))


def cdc_schema_per_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union of column names per listed table over its written changes."""
    return chg.column_names(written(spark, data_dir)).select("database_name", "table_name", "columns")


def cdc_column_case_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names per table that differ only in case (including reserved names)."""
    names = chg.column_names(written(spark, data_dir))
    return chg.case_conflicts(names, RESERVED)


# DuckDB SQL stating the same results (over the tables registered as views under their
# names): Debezium messages that are valid and carry a row to write.
DEBEZIUM_VALID_MESSAGES_SQL = """
WITH msgs AS (
    SELECT DISTINCT ON (topic, "partition", "offset") "partition" AS msg_partition, "offset" AS msg_offset,
           try(decode(value)) AS txt
    FROM debezium_feed
), parsed AS (
    SELECT msg_partition, msg_offset, txt FROM msgs
    WHERE txt IS NOT NULL AND trim(txt, ' ' || chr(9) || chr(10) || chr(13)) <> ''
      AND json_valid(txt) AND json_type(txt) = 'OBJECT'
)
SELECT msg_partition, msg_offset, json_extract_string(txt, '$.op') AS op,
       json_type(txt, '$.after') = 'OBJECT' AS has_after
FROM parsed
WHERE json_type(txt, '$.op') = 'VARCHAR'
  AND json_type(txt, '$.source') = 'OBJECT'
  AND json_extract_string(txt, '$.source.db') IS NOT NULL
  AND json_extract_string(txt, '$.source.table') IS NOT NULL
"""

DEBEZIUM_CHANGE_FILTER_SQL = f"""
SELECT msg_partition, msg_offset, op FROM ({DEBEZIUM_VALID_MESSAGES_SQL})
WHERE op IN ('c', 'r', 'u') AND has_after
"""

DEBEZIUM_OP_NORMALIZE_SQL = f"""
SELECT msg_partition, msg_offset, op AS raw_op,
       CASE op WHEN 'c' THEN 'insert' WHEN 'r' THEN 'insert' WHEN 'u' THEN 'upsert' WHEN 'd' THEN 'delete' END AS op
FROM ({DEBEZIUM_VALID_MESSAGES_SQL})
"""

# Canal messages kept as row changes, with their common operation name.
CANAL_DML_SQL = """
WITH msgs AS (
    SELECT DISTINCT ON (topic, "partition", "offset") "partition" AS msg_partition, "offset" AS msg_offset,
           try(decode(value)) AS txt
    FROM canal_feed
), parsed AS (
    SELECT * FROM msgs
    WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
      AND json_type(txt, '$.table') = 'VARCHAR'
)
SELECT msg_partition, msg_offset, json_extract_string(txt, '$.type') AS type,
       CASE json_extract_string(txt, '$.type') WHEN 'INSERT' THEN 'insert' WHEN 'UPDATE' THEN 'upsert'
            WHEN 'DELETE' THEN 'delete' END AS op
FROM parsed
WHERE json_type(txt, '$.type') = 'VARCHAR'
  AND json_extract_string(txt, '$.type') IN ('INSERT', 'UPDATE', 'DELETE')
  AND json_type(txt, '$.data') = 'ARRAY'
  AND NOT coalesce(json_type(txt, '$.isDdl') = 'BOOLEAN' AND json_extract(txt, '$.isDdl')::BOOLEAN, false)
"""

CANAL_DML_FILTER_SQL = f"SELECT msg_partition, msg_offset, type FROM ({CANAL_DML_SQL})"
CANAL_OP_NORMALIZE_SQL = CANAL_DML_SQL
