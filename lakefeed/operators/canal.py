"""Canal change events: decode, reject, filter, normalize and explode.

A Canal message holds a list of rows (``data``) of one table.  Each message
is parsed once into a variant; typed fields take a value only when its JSON
type matches, so a mistyped field is null rather than a guess.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakefeed.functions.payload import (
    allow_repeated_keys,
    document_field,
    is_blank,
    is_document,
    json_document,
    payload_text,
    readable_payload,
    typed_scalar,
)

# Canal row-change types and the common names they map to (case-sensitive).
OP_NAMES = {"INSERT": "insert", "UPDATE": "upsert", "DELETE": "delete"}

POSITION = ("msg_topic", "msg_partition", "msg_offset", "msg_ts")

ENVELOPE_COLUMNS = (
    "table", "type", "data", "database", "es", "id", "isDdl", "mysqlType", "old",
    "pkNames", "sql", "sqlType", "ts",
)


# Envelope fields a replication does not need.
OPTIONAL_FIELDS = ("es", "id", "mysqlType", "old", "pkNames", "sql", "sqlType", "ts")


def _envelope(doc: Column, fields: tuple[str, ...]) -> Column:
    def text(name: str) -> Column:
        return typed_scalar(document_field(doc, name), "STRING", "string").alias(name)

    def integer(name: str) -> Column:
        return typed_scalar(document_field(doc, name), "BIGINT", "bigint").alias(name)

    builders = {
        "table": lambda: text("table"),
        "type": lambda: text("type"),
        "data": lambda: document_field(doc, "data", "array<map<string,string>>").alias("data"),
        "database": lambda: text("database"),
        "es": lambda: integer("es"),
        "id": lambda: integer("id"),
        "isDdl": lambda: typed_scalar(document_field(doc, "isDdl"), "BOOLEAN", "boolean").alias("isDdl"),
        "mysqlType": lambda: document_field(doc, "mysqlType", "map<string,string>").alias("mysqlType"),
        "old": lambda: document_field(doc, "old", "array<map<string,string>>").alias("old"),
        "pkNames": lambda: document_field(doc, "pkNames", "array<string>").alias("pkNames"),
        "sql": lambda: text("sql"),
        "sqlType": lambda: document_field(doc, "sqlType", "map<string,int>").alias("sqlType"),
        "ts": lambda: integer("ts"),
    }
    return F.struct(*(builders[c]() for c in ENVELOPE_COLUMNS if c not in OPTIONAL_FIELDS or c in fields))


def decode(messages: DataFrame, fields: tuple[str, ...] = OPTIONAL_FIELDS) -> DataFrame:
    """Parse every message once; keep position, the envelope fields and a reason.

    ``reason`` is null for a valid message, else the first that applies:
    ``null``, ``empty``, ``unparsable``, ``no_table`` (table missing or null;
    an empty name is valid).  ``fields`` picks which of
    :data:`OPTIONAL_FIELDS` to build; the payload bytes are kept for rejected
    messages only.
    """
    allow_repeated_keys(messages.sparkSession)
    text = payload_text("value")
    # Two generator stages: parse once, then read fields from the parsed value.
    parsed = messages.select(F.inline(F.array(F.struct(
        *(F.col(c) for c in POSITION),
        F.col("value"),
        F.col("value").isNull().alias("is_null"),
        is_blank(text).alias("is_blank"),
        json_document(text).alias("doc"),
    ))))
    frame = parsed.select(F.inline(F.array(F.struct(
        *(F.col(c) for c in POSITION),
        F.col("value"),
        F.col("is_null"),
        F.col("is_blank"),
        is_document(F.col("doc")).alias("parsed"),
        F.when(is_document(F.col("doc")), _envelope(F.col("doc"), fields)).alias("env"),
    ))))
    reason = (
        F.when(F.col("is_null"), "null")
        .when(F.col("is_blank"), "empty")
        .when(~F.col("parsed"), "unparsable")
        .when(F.col("env")["table"].isNull(), "no_table")
    )
    kept = [c for c in ENVELOPE_COLUMNS if c not in OPTIONAL_FIELDS or c in fields]
    return frame.select(
        *POSITION,
        F.when(reason.isNotNull(), F.col("value")).alias("value"),
        "parsed",
        *(F.col("env")[c].alias(c) for c in kept),
        reason.alias("reason"),
    )


def envelopes(decoded: DataFrame) -> DataFrame:
    return decoded.where("parsed").select("msg_partition", "msg_offset", *ENVELOPE_COLUMNS)


def rejects(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNotNull()).select(
        *POSITION, "reason", readable_payload("value").alias("value")
    )


def dml_filter(decoded: DataFrame) -> DataFrame:
    """Valid row-change messages: exact INSERT/UPDATE/DELETE, data present, not DDL.

    A missing ``isDdl`` counts as false; an empty ``data`` list is kept.
    """
    return decoded.where(
        F.col("reason").isNull()
        & F.col("type").isin(*OP_NAMES)
        & F.col("data").isNotNull()
        & ~F.coalesce(F.col("isDdl"), F.lit(False))
    )


def normalize_op(raw: Column) -> Column:
    expr = None
    for code, name in OP_NAMES.items():
        expr = (F.when if expr is None else expr.when)(raw == F.lit(code), F.lit(name))
    return expr


def explode_rows(decoded: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One normalized change per element of ``data``, with its list position; ``carry`` names more columns to keep."""
    kept = dml_filter(decoded).select(
        *POSITION, "database", "table", normalize_op(F.col("type")).alias("op"), "data", *carry
    )
    return kept.select(
        *POSITION,
        F.col("database").alias("database_name"),
        F.col("table").alias("table_name"),
        "op",
        F.posexplode("data").alias("pos", "row"),
        *carry,
    ).select(*POSITION, "pos", "database_name", "table_name", "op", "row", *carry)
