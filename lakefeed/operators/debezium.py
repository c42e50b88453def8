"""Debezium change events: decode, reject, filter and normalize.

Input is a frame of messages with ``msg_partition``, ``msg_offset``,
``msg_ts`` and the binary ``value``.  Each message is parsed exactly once:
the parsed envelope is materialised through a generator (``inline``), which
stops Catalyst from copying the parser into every later predicate.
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
    variant_kind,
)

# Debezium operation codes and the common names they map to.  Snapshot reads
# ('r') and creates ('c') insert; updates ('u') upsert; deletes ('d') delete.
OP_NAMES = {"c": "insert", "r": "insert", "u": "upsert", "d": "delete"}
# Codes that carry a row to write.
WRITE_OPS = ("c", "r", "u")

POSITION = ("msg_topic", "msg_partition", "msg_offset", "msg_ts")


# Envelope fields beyond what a replication needs (op, after, source db/table).
OPTIONAL_FIELDS = ("before", "source", "ts_ms", "transaction")


def _envelope(doc: Column, fields: tuple[str, ...]) -> Column:
    parts = [
        document_field(doc, "after", "map<string,string>").alias("after"),
        document_field(doc, "op", "string").alias("op"),
        (variant_kind(document_field(doc, "op")) == F.lit("STRING")).alias("op_is_text"),
        document_field(doc, "source.db", "string").alias("source_db"),
        document_field(doc, "source.table", "string").alias("source_table"),
    ]
    if "before" in fields:
        parts.append(document_field(doc, "before", "map<string,string>").alias("before"))
    if "source" in fields:
        parts.append(document_field(doc, "source", "map<string,string>").alias("source"))
    if "ts_ms" in fields:
        parts.append(typed_scalar(document_field(doc, "ts_ms"), "BIGINT", "bigint").alias("ts_ms"))
    if "transaction" in fields:
        parts.append(document_field(doc, "transaction", "string").alias("transaction"))
    return F.struct(*parts)


def decode(messages: DataFrame, fields: tuple[str, ...] = OPTIONAL_FIELDS) -> DataFrame:
    """Parse every message once; keep position, envelope fields and a reason.

    ``reason`` is null for a valid message, else the first that applies:
    ``null``, ``empty``, ``unparsable``, ``no_op``, ``no_source``.  Unknown
    ops and unknown fields are valid.  ``parsed`` tells whether the payload
    was one JSON object (the envelope fields are null otherwise).  ``fields``
    picks which of :data:`OPTIONAL_FIELDS` to build; the payload bytes are
    kept for rejected messages only.
    """
    allow_repeated_keys(messages.sparkSession)
    text = payload_text("value")
    # Stage 1 parses each payload once; stage 2 reads the envelope fields from
    # the parsed value.  Each stage is a generator, so Catalyst neither copies
    # the parser into every field nor into later predicates.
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
    env = F.col("env")
    reason = (
        F.when(F.col("is_null"), "null")
        .when(F.col("is_blank"), "empty")
        .when(~F.col("parsed"), "unparsable")
        .when(env["op"].isNull() | ~env["op_is_text"], "no_op")
        .when(env["source_db"].isNull() | env["source_table"].isNull(), "no_source")
    )
    optional = [env[f].alias(f) for f in OPTIONAL_FIELDS if f in fields]
    return frame.select(
        *POSITION,
        F.when(reason.isNotNull(), F.col("value")).alias("value"),
        "parsed",
        env["after"].alias("after"),
        env["op"].alias("op"),
        env["source_db"].alias("source_db"),
        env["source_table"].alias("source_table"),
        *optional,
        reason.alias("reason"),
    )


def envelopes(decoded: DataFrame) -> DataFrame:
    """The six envelope fields of every parsable message."""
    return decoded.where("parsed").select(
        "msg_partition", "msg_offset", "before", "after", "source", "op", "ts_ms", "transaction"
    )


def rejects(decoded: DataFrame) -> DataFrame:
    """Messages that cannot be processed, each with its reason and readable text."""
    return decoded.where(F.col("reason").isNotNull()).select(
        *POSITION, "reason", readable_payload("value").alias("value")
    )


def valid(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNull())


def normalize_op(raw: Column) -> Column:
    """Common operation name of a Debezium code; null for unknown codes."""
    expr = None
    for code, name in OP_NAMES.items():
        expr = (F.when if expr is None else expr.when)(raw == F.lit(code), F.lit(name))
    return expr


def change_filter(decoded: DataFrame) -> DataFrame:
    """Valid messages that carry a row to write: c, r or u with an after object."""
    return valid(decoded).where(F.col("op").isin(*WRITE_OPS) & F.col("after").isNotNull())


def after_image(decoded: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Normalized changes: source address, common op and the after image; ``carry`` names more columns to keep."""
    return change_filter(decoded).select(
        *POSITION,
        F.lit(0).alias("pos"),
        F.col("source_db").alias("database_name"),
        F.col("source_table").alias("table_name"),
        normalize_op(F.col("op")).alias("op"),
        F.col("after").alias("row"),
        *carry,
    )


def row_images(decoded: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Like :func:`after_image`, with valid deletes, whose row is the before image (null if there is none).

    Both kinds come from one pass over the messages.
    """
    deleted = F.col("op") == F.lit("d")
    return valid(decoded).where(deleted | (F.col("op").isin(*WRITE_OPS) & F.col("after").isNotNull())).select(
        *POSITION,
        F.lit(0).alias("pos"),
        F.col("source_db").alias("database_name"),
        F.col("source_table").alias("table_name"),
        normalize_op(F.col("op")).alias("op"),
        F.when(deleted, F.col("before")).otherwise(F.col("after")).alias("row"),
        *carry,
    )
