"""Restoring not-modified revisits in web archives.

A crawler that asks for a page again may get "not modified" and stores a
revisit record without content.  Its content is that of the latest earlier full
response of the same canonical URL, provided that the validators agree.

The as-of join cuts each URL's history into time slots.  A revisit finds its
response within its slot, or else in the latest earlier slot that has one, of
which a URL has few.  So a URL with very many records is never sorted as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Header fields that a not-modified answer may update in the stored response.
UPDATED = ["cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]


def canonical_url(url: Column) -> Column:
    """Host in lower case without ``www.`` and default port, then path and query; scheme and fragment are dropped."""
    bare = F.regexp_replace(url, r"(?s)^\s*[A-Za-z][A-Za-z0-9+.-]*://|#.*$|\s+$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"(?s)^([^/?]*)", 1)), r"^www\.|:(80|443)$", "")
    rest = F.regexp_extract(bare, r"(?s)^[^/?]*(.*)$", 1)
    return F.concat(host, F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest)))


def _validator(name: str) -> Column:
    return F.element_at("headers", name)


def resolve_revisits(records: DataFrame, slot_seconds: int = 3600) -> DataFrame:
    """Find the content and headers of each not-modified revisit.

    ``records`` has ``record_id`` long, ``url``, ``fetched_at`` timestamp,
    ``status`` int and ``headers`` map with lower-case names.  Status 304 marks a
    revisit, 200 a full response; others are left out, as are records without an
    id, URL or time.  At equal times, the response comes first and the greater
    id is the later one.

    Returns one row per revisit: ``record_id``, ``canonical_url``,
    ``fetched_at``, ``refers_to`` (the response, or null), ``headers`` (the
    response's, updated by the permitted ones of the revisit) and ``outcome``:
    ``resolved``; ``changed`` if an entity tag or, without one, a modification
    time differs; ``missing`` if there is no earlier response.
    """
    known = records.where("record_id is not null and url is not null and fetched_at is not null and status in (200, 304)").select(
        "record_id", canonical_url(F.col("url")).alias("canonical_url"), "fetched_at", "status", "headers",
        F.floor(F.unix_timestamp("fetched_at") / slot_seconds).alias("slot"))
    place = F.struct("fetched_at", "record_id")
    full = F.when(F.col("status") == 200, F.struct("record_id", _validator("etag").alias("etag"), _validator("last-modified").alias("modified")))
    within = Window.partitionBy("canonical_url", "slot").orderBy("fetched_at", "status", "record_id")
    seen = known.withColumn("base", F.last(full, ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, 0)))

    # the last response of each slot, handed on to later slots
    slots = known.groupBy("canonical_url", "slot").agg(F.max_by(full, F.when(F.col("status") == 200, place)).alias("latest"))
    before = Window.partitionBy("canonical_url").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.select("canonical_url", "slot", F.last("latest", ignorenulls=True).over(before).alias("earlier"))
    revisits = seen.where("status = 304").join(slots, ["canonical_url", "slot"]).withColumn("base", F.coalesce("base", "earlier"))

    etag, modified = _validator("etag"), _validator("last-modified")
    changed = F.when(etag.isNotNull() & F.col("base.etag").isNotNull(), etag != F.col("base.etag")).otherwise(
        F.coalesce(modified != F.col("base.modified"), F.lit(False)))
    judged = revisits.withColumn(
        "outcome", F.when(F.col("base").isNull(), "missing").when(changed, "changed").otherwise("resolved")
    ).withColumn("refers_to", F.when(F.col("outcome") == "resolved", F.col("base.record_id")))
    stored = known.where("status = 200").select(F.col("record_id").alias("refers_to"), F.col("headers").alias("stored"))
    stored = stored.groupBy("refers_to").agg(F.any_value("stored").alias("stored"))
    updates = F.map_filter("headers", lambda k, v: k.isin(UPDATED) & v.isNotNull())
    merged = F.map_concat(F.map_filter("stored", lambda k, _: ~F.coalesce(F.array_contains(F.map_keys(updates), k), F.lit(False))), updates)
    return judged.join(stored, "refers_to", "left").select(
        "record_id", "canonical_url", "fetched_at", "refers_to",
        F.when(F.col("refers_to").isNotNull(), F.coalesce(merged, F.col("stored"))).alias("headers"), "outcome")
