"""Keyed merges: keep the latest version of each record.

Every merge here is one ``groupBy(id).agg(max_by(row, ordering))``.  Unlike
``row_number()`` over a window, ``max_by`` aggregates partially before the
shuffle, so a hot key (one product carrying a large share of all changes)
collapses to one row per map task instead of landing whole in one reducer.

Orderings are structs compared field by field; a null field sorts lowest, so
a null ordering value loses to any value.  Strings compare by code point,
which is why ``"9"`` beats ``"10"`` unless the ordering is cast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Conflict rules.  EVENT_TIME: the greater ordering value wins, so a late
# update loses.  LAST_WRITE: the later commit wins whatever its ordering value.
EVENT_TIME = "event_time"
LAST_WRITE = "last_write"


def keep_latest(df: DataFrame, id_cols: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per ``id_cols``: the row whose ``order`` struct is greatest."""
    ids = list(id_cols)
    payload = [c for c in df.columns if c not in ids]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    winners = df.groupBy(*ids).agg(F.max_by(F.struct(*payload), F.struct(*order_cols)).alias("_winner"))
    return winners.select(*ids, *(F.col("_winner")[c].alias(c) for c in payload))


def change_order(conflict: str, ord_col: str = "ord", commit_col: str | None = None,
                 seq: Sequence[str] = ("msg_ts", "msg_partition", "msg_offset", "pos")) -> list[str]:
    """Ordering columns for a conflict rule.

    Event time: ordering value, then commit, then message order.  Last write:
    commit first, then ordering value, then message order.
    """
    commit = [commit_col] if commit_col else []
    if conflict == EVENT_TIME:
        return [ord_col, *commit, *seq]
    if conflict == LAST_WRITE:
        return [*commit, ord_col, *seq]
    raise ValueError(f"unknown conflict rule {conflict!r}")


def upsert(stored: DataFrame, incoming: DataFrame, id_cols: Sequence[str], conflict: str,
           ord_col: str = "ord", commit_col: str = "commit",
           seq: Sequence[str] = ("msg_ts", "msg_partition", "msg_offset", "pos")) -> DataFrame:
    """Merge incoming changes into stored rows; both carry the ordering columns.

    New ids are inserted, untouched ids stay.  Under ``EVENT_TIME`` an
    incoming change replaces a stored row only when its ordering value is
    greater or equal (its commit is later, so equal values go to it).  Under
    ``LAST_WRITE`` the incoming batch's best change always replaces it.
    """
    both = stored.unionByName(incoming, allowMissingColumns=True)
    return keep_latest(both, id_cols, change_order(conflict, ord_col, commit_col, seq))


def prior_max(df: DataFrame, id_cols: Sequence[str], order_cols: Sequence[str], value: str, chunk: str) -> DataFrame:
    """Add ``prior_<value>``: the greatest value over earlier rows of the same id.

    Skew-safe: rows are cut into ``chunk`` groups (consecutive in ``order_cols``);
    a per-chunk maximum is aggregated first, a running maximum over chunks
    gives what precedes each chunk, and only rows of one (id, chunk) are
    sorted together.  A hot key therefore never lands whole in one task.
    Both steps need the rows, so these are made once and kept in the session's
    checkpoint folder; pass only columns that are needed.
    """
    df = df.checkpoint()
    per_chunk = df.groupBy(*id_cols, chunk).agg(F.max(value).alias("_chunk_max"))
    before = Window.partitionBy(*id_cols).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_chunk.select(*id_cols, chunk, F.max("_chunk_max").over(before).alias("_carry"))
    inside = Window.partitionBy(*id_cols, chunk).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumn("_local", F.max(value).over(inside))
    joined = local.join(carried, [*id_cols, chunk], "left")
    return joined.withColumn(f"prior_{value}", F.greatest("_carry", "_local")).drop("_carry", "_local")


def following(df: DataFrame, id_cols: Sequence[str], value: str, chunk: str) -> DataFrame:
    """Add ``next_<value>``: the smallest greater value of the same id, whose values are all different.

    Cut into chunks for the same reason as in :func:`prior_max`.
    """
    firsts = df.groupBy(*id_cols, chunk).agg(F.min(value).alias("_first"))
    later = F.lead("_first").over(Window.partitionBy(*id_cols).orderBy(chunk))
    inside = F.lead(value).over(Window.partitionBy(*id_cols, chunk).orderBy(value))
    joined = df.withColumn("_inside", inside).join(firsts.select(*id_cols, chunk, later.alias("_later")), [*id_cols, chunk])
    return joined.withColumn(f"next_{value}", F.coalesce("_inside", "_later")).drop("_inside", "_later")


def change_feed(log: DataFrame, id_cols: Sequence[str], order: Sequence[str], commit_col: str) -> DataFrame:
    """The rows that each commit inserted or replaced, from a log of all changes.

    One row per commit and id whose best change so far came with that commit, and
    ``change``: ``insert`` if no earlier commit changed the id, else ``update``.
    """
    ids, payload = list(id_cols), [c for c in log.columns if c not in (*id_cols, commit_col)]
    best = log.withColumn("_order", F.struct(*order)).groupBy(*ids, commit_col).agg(
        F.max("_order").alias("_best"), F.max_by(F.struct(*payload), "_order").alias("_winner"))
    before = Window.partitionBy(*ids).orderBy(commit_col).rowsBetween(Window.unboundedPreceding, -1)
    judged = best.withColumn("_prior", F.max("_best").over(before))
    won = judged.where(F.col("_prior").isNull() | (F.col("_best") > F.col("_prior")))
    return won.select(*ids, commit_col, F.when(F.col("_prior").isNull(), "insert").otherwise("update").alias("change"), "_winner.*")


def retain_history(log: DataFrame, id_cols: Sequence[str], order: Sequence[str], commit_col: str,
                   keep: int = 2) -> DataFrame:
    """Change-log rows needed to read each of the last ``keep`` commits.

    Rows of the last ``keep - 1`` commits stay in full; all earlier rows of
    an id collapse to their winner, which is what the oldest kept commit reads.
    """
    floor = recent_commit_floor(log, commit_col, keep - 1)
    if floor is None:
        return keep_latest(log, id_cols, order)
    is_recent = F.col(commit_col) >= F.lit(floor)
    older = keep_latest(log.where(~is_recent), id_cols, order)
    return older.unionByName(log.where(is_recent))


def recent_commit_floor(log: DataFrame, commit_col: str, n: int):
    """The oldest of the ``n`` most recent commit values, or None for ``n < 1``.

    Only ``n`` values reach the driver.
    """
    if n < 1:
        return None
    rows = log.select(commit_col).distinct().orderBy(F.col(commit_col).desc()).limit(n).collect()
    return rows[-1][0] if rows else None
