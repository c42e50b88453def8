"""Queries compared with DuckDB SQL and with brute-force Python models."""

import datetime as dt
import json
import os
from decimal import Decimal, InvalidOperation

import duckdb
import pyarrow.parquet as pq
import pytest

from lakefeed.plans import decoding, replication, reports
from models import iso_month, sql_month, text_of

TABLES = ("debezium_feed", "canal_feed", "ad_event_feed", "table_specs", "log_samples", "consumer_offsets")


def data_dirs(root):
    return [d for d in (os.path.join(root, "sf0.001"), os.path.join(root, "odd")) if os.path.isdir(d)]


def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def as_set(rows, cols):
    return {tuple(r[c] for c in cols) for r in rows}


@pytest.mark.parametrize("plan, sql", [
    (decoding.debezium_change_filter, decoding.DEBEZIUM_CHANGE_FILTER_SQL),
    (decoding.debezium_op_normalize, decoding.DEBEZIUM_OP_NORMALIZE_SQL),
    (decoding.canal_dml_filter, decoding.CANAL_DML_FILTER_SQL),
    (decoding.canal_op_normalize, decoding.CANAL_OP_NORMALIZE_SQL),
])
def test_plan_matches_reference_sql(spark, data_root, plan, sql):
    for data_dir in data_dirs(data_root):
        df = plan(spark, data_dir)
        got = as_set([r.asDict() for r in df.collect()], df.columns)
        cur = duck(data_dir).execute(sql)
        names = [d[0] for d in cur.description]
        want = as_set([dict(zip(names, r)) for r in cur.fetchall()], df.columns)
        assert got == want, (plan.__name__, data_dir, list(got ^ want)[:5])


def same_text(a, b):
    if a == b:
        return True
    try:
        return Decimal(a) == Decimal(b)
    except (InvalidOperation, TypeError):
        return False


def debezium_upsert_model(data_dir):
    """The event-time upsert of the Debezium feed, computed row by row in Python."""
    specs = [s for s in pq.read_table(f"{data_dir}/table_specs.parquet").to_pylist() if s["feed"] == "debezium"]
    by_table = {(s["database_name"], s["table_name"]): s for s in specs}
    seen, best = set(), {}
    for m in pq.read_table(f"{data_dir}/debezium_feed.parquet").to_pylist():
        pos = (m["topic"], m["partition"], m["offset"])
        if pos in seen or m["value"] is None:
            continue
        seen.add(pos)
        try:
            doc = json.loads(m["value"].decode("utf-8"), parse_float=Decimal)
        except (UnicodeDecodeError, ValueError):
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("op"), str):
            continue
        src, after = doc.get("source"), doc.get("after")
        if not isinstance(src, dict) or src.get("db") is None or src.get("table") is None:
            continue
        if doc["op"] not in ("c", "r", "u") or not isinstance(after, dict):
            continue
        spec = by_table.get((src["db"], src["table"]))
        if spec is None:
            continue
        row = {k: text_of(v) for k, v in after.items()}
        key, month = row.get(spec["record_key"]), iso_month(row.get(spec["partition_time_column"]))
        if not key or month is None:
            continue
        ord_ = row.get(spec["precombine_key"])
        rank = (ord_ is not None, ord_ or "", m["timestamp"], m["partition"], m["offset"])
        ident = (src["db"], src["table"], key, month)
        if ident not in best or rank > best[ident][0]:
            best[ident] = (rank, {k: v for k, v in row.items() if v is not None})
    return {k: v[1] for k, v in best.items()}


def assert_rows_match(got_rows, model):
    got = {(r["database_name"], r["table_name"], r["record_key"], r["year_month"]): r["row"] for r in got_rows}
    assert set(got) == set(model)
    for ident, row in model.items():
        assert set(got[ident]) == set(row), ident
        assert all(same_text(got[ident][k], row[k]) for k in row), ident


def test_precombine_matches_python_model(spark, data_root):
    for data_dir in data_dirs(data_root):
        assert_rows_match(reports.cdc_precombine_latest(spark, data_dir).collect(), debezium_upsert_model(data_dir))


def test_streamed_upsert_matches_python_model(spark, small_dir):
    assert_rows_match(replication.debezium_replicate_upsert(spark, small_dir).collect(),
                      debezium_upsert_model(small_dir))


def test_offset_ledger_matches_sql(spark, small_dir):
    df = replication.stream_offset_ledger(spark, small_dir)
    got = as_set([r.asDict() for r in df.collect()], df.columns)
    cur = duck(small_dir).execute(replication.STREAM_OFFSET_LEDGER_SQL)
    names = [d[0] for d in cur.description]
    assert got == as_set([dict(zip(names, r)) for r in cur.fetchall()], df.columns)


def canal_upsert_model(data_dir):
    specs = [s for s in pq.read_table(f"{data_dir}/table_specs.parquet").to_pylist() if s["feed"] == "canal"]
    by_table = {(s["database_name"], s["table_name"]): s for s in specs}
    seen, best = set(), {}
    for m in pq.read_table(f"{data_dir}/canal_feed.parquet").to_pylist():
        pos = (m["topic"], m["partition"], m["offset"])
        if pos in seen or m["value"] is None:
            continue
        seen.add(pos)
        try:
            doc = json.loads(m["value"].decode("utf-8"))
        except (UnicodeDecodeError, ValueError):
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("table"), str):
            continue
        if doc.get("type") not in ("INSERT", "UPDATE") or not isinstance(doc.get("data"), list):
            continue
        if doc.get("isDdl") is True:
            continue
        spec = by_table.get((doc.get("database"), doc["table"]))
        if spec is None:
            continue
        for i, image in enumerate(doc["data"]):
            row = {k: text_of(v) for k, v in image.items()}
            key, month = row.get(spec["record_key"]), sql_month(row.get(spec["partition_time_column"]))
            if not key or month is None:
                continue
            ord_ = row.get(spec["precombine_key"])
            rank = (ord_ is not None, ord_ or "", m["timestamp"], m["partition"], m["offset"], i)
            ident = (doc.get("database"), doc["table"], key, month)
            if ident not in best or rank > best[ident][0]:
                best[ident] = (rank, {k: v for k, v in row.items() if v is not None})
    return {k: v[1] for k, v in best.items()}


def test_canal_upsert_matches_python_model(spark, small_dir):
    assert_rows_match(replication.canal_replicate_upsert(spark, small_dir).collect(), canal_upsert_model(small_dir))


def event_upsert_model(data_dir):
    """One row per mmid: last arrival slot holding it, then greatest timestamp, then later message."""
    fields = ("mmid", "ad_type", "ad_type_name", "app_id", "country_code", "date", "publisher_id", "timestamp",
              "traffic_source", "unit_id")
    ints = {"ad_type", "timestamp", "traffic_source"}
    seen, best = set(), {}
    for m in pq.read_table(f"{data_dir}/ad_event_feed.parquet").to_pylist():
        pos = (m["topic"], m["partition"], m["offset"])
        if pos in seen or m["value"] is None:
            continue
        seen.add(pos)
        try:
            doc = json.loads(m["value"].decode("utf-8"))
        except (UnicodeDecodeError, ValueError):
            continue
        if not isinstance(doc, dict) or not doc.get("mmid") or not isinstance(doc.get("mmid"), str):
            continue
        row = {}
        for f in fields:
            v = doc.get(f)
            if f in ints:
                row[f] = v if isinstance(v, int) and not isinstance(v, bool) else None
            else:
                row[f] = text_of(v)
        slot = int(m["timestamp"].timestamp()) // 600
        ts = row["timestamp"]
        rank = (slot, ts is not None, ts if ts is not None else 0, m["timestamp"], m["partition"], m["offset"])
        clock = dt.datetime.fromtimestamp(slot * 600, dt.timezone.utc)
        row.update(logday=clock.strftime("%Y%m%d"), hm=clock.strftime("%H%M"))
        if row["mmid"] not in best or rank > best[row["mmid"]][0]:
            best[row["mmid"]] = (rank, row)
    return {k: v[1] for k, v in best.items()}
