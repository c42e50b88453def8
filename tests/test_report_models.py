"""Report plans compared with brute-force Python models on the small tables."""

import pyarrow.parquet as pq
import pytest

from lakefeed.plans import replication, reports
from models import written_changes


@pytest.fixture(scope="module")
def changes(small_dir):
    return written_changes(pq, small_dir)


def test_partition_scope_duplicates(spark, small_dir, changes):
    months = {}
    for c in changes:
        months.setdefault((c["db"], c["table"], c["key"]), set()).add(c["month"])
    want = {(*k, len(v), tuple(sorted(v))) for k, v in months.items() if len(v) >= 2}
    got = {(r["database_name"], r["table_name"], r["record_key"], r["n_months"], tuple(r["months"]))
           for r in reports.cdc_partition_scope_duplicates(spark, small_dir).collect()}
    assert got == want


def stale_model(data_dir, feed):
    newest, want = {}, set()
    for c in sorted(written_changes(pq, data_dir, (feed,)), key=lambda c: c["seq"]):
        ident = (c["db"], c["table"], c["key"], c["month"])
        prev = newest.get(ident)
        if prev is not None and (c["ord"] is None or prev > c["ord"]):
            position = (c["seq"][1], c["seq"][2]) if feed == "debezium" else (c["seq"][1], c["seq"][2], c["seq"][3])
            want.add((*position, *ident, c["ord"], prev))
        if c["ord"] is not None and (prev is None or c["ord"] > prev):
            newest[ident] = c["ord"]
    return want


def test_stale_update_report(spark, small_dir):
    got = {tuple(r) for r in reports.cdc_stale_update_report(spark, small_dir).collect()}
    assert got == stale_model(small_dir, "debezium")


def test_canal_stale_update_report(spark, data_root):
    import os

    for data_dir in (os.path.join(data_root, "sf0.001"), os.path.join(data_root, "sf0.01")):
        got = {tuple(r) for r in reports.canal_stale_update_report(spark, data_dir).collect()}
        assert got == stale_model(data_dir, "canal")


def test_hot_keys_meet_their_bounds(spark, small_dir, changes):
    count, total = {}, {}
    for c in changes:
        k = (c["db"], c["table"], c["key"])
        count[k] = count.get(k, 0) + 1
        total[k[:2]] = total.get(k[:2], 0) + 1
    got = {(r["database_name"], r["table_name"], r["record_key"]): r["approx_changes"]
           for r in reports.cdc_hot_keys_approx(spark, small_dir).collect()}
    assert {k for k, n in count.items() if n >= 0.01 * total[k[:2]]} <= set(got)
    assert not {k for k in got if count[k] < 0.005 * total[k[:2]]}
    assert all(abs(v - count[k]) <= 0.005 * total[k[:2]] for k, v in got.items())


def test_distinct_keys_within_error(spark, small_dir, changes):
    exact = {}
    for c in changes:
        exact.setdefault((c["db"], c["table"], c["month"]), set()).add(c["key"])
    got = {(r["database_name"], r["table_name"], r["year_month"]): r["approx_keys"]
           for r in reports.cdc_distinct_keys_approx(spark, small_dir).collect()}
    assert set(got) == set(exact)
    for k, keys in exact.items():
        assert abs(got[k] - len(keys)) <= (2 if len(keys) < 40 else 0.05 * len(keys))


def test_compaction_counts(spark, small_dir):
    slots = {}
    for c in written_changes(pq, small_dir, ("debezium",)):
        slots.setdefault((c["db"], c["table"]), set()).add(int(c["seq"][0].timestamp()) // 600)
    want = {(*k, len(v), len(v) // 20, len(v) % 20) for k, v in slots.items()}
    assert {tuple(r) for r in replication.table_compact(spark, small_dir).collect()} == want


def test_table_freshness(spark, small_dir, changes):
    import datetime as dt

    from models import iso_month, sql_month

    want = {}
    for c in changes:
        t = (c["db"], c["table"])
        ids, newest, last = want.get(t, (set(), None, None))
        ids.add((c["key"], c["month"]))
        text = c["ord"]
        stamp = None
        if iso_month(text):
            stamp = dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ")
        elif sql_month(text):
            stamp = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        newest = max(filter(None, (newest, stamp)), default=None)
        arrival = c["seq"][0].replace(tzinfo=None)
        want[t] = (ids, newest, max(filter(None, (last, arrival))))
    got = {(r["database_name"], r["table_name"]): (r["n_rows"], r["newest_change"], r["last_arrival"])
           for r in reports.cdc_table_freshness(spark, small_dir).collect()}
    assert got == {t: (len(ids), newest, last) for t, (ids, newest, last) in want.items()}


@pytest.mark.parametrize("query", [
    reports.cdc_hot_keys_approx,
    reports.cdc_schema_evolve_additive,
    reports.cdc_table_freshness,
    reports.cdc_deleted_keys_retained,
])
def test_messages_are_not_parsed_again_for_each_part_of_a_report(spark, small_dir, query):
    plan = query(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") <= 2


@pytest.mark.parametrize("query", [reports.cdc_stale_update_report, reports.canal_stale_update_report, reports.cdc_reject_summary])
def test_reports_read_only_the_fields_they_need(spark, small_dir, query):
    plan = query(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert not [name for name in ("before", "mysqlType", "ts_ms") if name in plan]


@pytest.mark.parametrize("query, unread", [
    (reports.cdc_stale_update_report, ("before", "mysqlType", "ts_ms")),
    (reports.canal_stale_update_report, ("before", "mysqlType", "ts_ms")),
])
def test_comparing_a_row_with_its_past_parses_each_message_once(spark, small_dir, monkeypatch, query, unread):
    plans, frame = [], type(spark.range(0))
    plan_of = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    kept = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df, *args: plans.append(plan_of(df)) or kept(df, *args))
    plans.append(plan_of(query(spark, small_dir)))
    assert sum(plan.count("parseJson") for plan in plans) == 1
    assert not [name for name in unread for plan in plans if name in plan]
