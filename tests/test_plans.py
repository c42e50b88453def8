"""Replication plans compared with a Python model that applies the same changes one by one."""

import pyarrow.parquet as pq
import pytest

from lakefeed.plans import replication, reports
from models import written_changes
from test_cross_checks import assert_rows_match, same_text


def latest(changes, months=True):
    """The newest version per key and month (or per key alone)."""
    best = {}
    for c in changes:
        ident = (c["db"], c["table"], c["key"], c["month"])[: 4 if months else 3]
        rank = (c["ord"] is not None, c["ord"] or "", c["seq"])
        if ident not in best or rank > best[ident][0]:
            best[ident] = (rank, {k: v for k, v in c["row"].items() if v is not None})
    return {ident: row for ident, (_, row) in best.items()}


@pytest.fixture(scope="module")
def changes(small_dir):
    return {feed: written_changes(pq, small_dir, (feed,)) for feed in ("debezium", "canal")}


@pytest.mark.parametrize("feed, plan", [
    ("debezium", replication.debezium_replicate_merge_on_read),
    ("debezium", replication.debezium_replicate_bucketed),
    ("debezium", replication.debezium_restart_resume),
    ("debezium", reports.upsert_event_time),
    ("canal", replication.canal_replicate_merge_on_read),
    ("canal", replication.canal_restart_resume),
    ("canal", reports.upsert_partition_scoped),
])
def test_plan_keeps_the_newest_version(spark, small_dir, changes, feed, plan):
    assert_rows_match(plan(spark, small_dir).collect(), latest(changes[feed]))


def test_second_delivery_changes_no_table(spark, small_dir, changes):
    rows = replication.cdc_replay_same_batch(spark, small_dir).collect()
    for feed in ("debezium", "canal"):
        assert_rows_match([r for r in rows if r["feed"] == feed], latest(changes[feed]))


@pytest.mark.parametrize("feed, plan", [
    ("debezium", replication.debezium_replicate_global_key),
    ("canal", replication.upsert_unpartitioned),
])
def test_table_wide_keys(spark, small_dir, changes, feed, plan):
    want = latest(changes[feed], months=False)
    got = {(r["database_name"], r["table_name"], r["record_key"]): r["row"] for r in plan(spark, small_dir).collect()}
    assert set(got) == set(want)
    assert all(set(got[k]) == set(row) and all(same_text(got[k][c], row[c]) for c in row) for k, row in want.items())


@pytest.mark.parametrize("feed, plan", [
    ("debezium", replication.debezium_replicate_append),
    ("canal", replication.canal_replicate_append),
    ("canal", replication.sink_insert_append),
])
def test_append_holds_every_change_once(spark, small_dir, changes, feed, plan):
    df = plan(spark, small_dir)
    got = [tuple(r) for r in df.selectExpr("database_name", "table_name", "record_key", "year_month", "msg_partition",
                                           "msg_offset", "pos" if "pos" in df.columns else "0").collect()]
    want = [(c["db"], c["table"], c["key"], c["month"], *c["seq"][1:]) for c in changes[feed]]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("feed, group, plan", [
    ("debezium", "retail-cdc-g1", replication.debezium_start_from_committed),
    ("canal", "ledger-cdc-g1", replication.canal_start_from_committed),
])
def test_start_from_committed_offsets(spark, small_dir, changes, feed, group, plan):
    start = {r["partition"]: r["committed_offset"] for r in pq.read_table(f"{small_dir}/consumer_offsets.parquet").to_pylist()
             if r["group_id"] == group}
    seen = [c for c in changes[feed] if c["seq"][2] >= start.get(c["seq"][1], 0)]
    assert_rows_match(plan(spark, small_dir).collect(), latest(seen))


def test_catalog_shows_every_row_and_month(spark, small_dir, changes):
    want = {}
    for db, table, _, month in {**latest(changes["debezium"]), **latest(changes["canal"])}:
        want.setdefault((db, table), []).append(month)
    got = {(r["database_name"], r["table_name"]): (r["n_rows"], r["n_partitions"])
           for r in replication.catalog_register(spark, small_dir).collect()}
    assert got == {k: (len(v), len(set(v))) for k, v in want.items()}


def test_back_to_back_batches_take_in_all_feeds(spark, small_dir):
    got = {}
    for r in replication.stream_micro_batch(spark, small_dir).collect():
        got[r["feed"]] = got.get(r["feed"], 0) + r["n_in"]
    assert set(got) == {"debezium", "canal", "events"}
    assert got["events"] == pq.read_table(f"{small_dir}/ad_event_feed.parquet").num_rows
