"""Keyed tables: upsert rules, replays, merge-on-read, compaction, moves."""

import datetime as dt
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakefeed.operators.merge import EVENT_TIME, LAST_WRITE
from lakefeed.sinks.keyed_table import KeyedTable, SchemaConflict, TableOptions, row_map

CHANGE_SCHEMA = ("record_key string, year_month string, ord string, commit bigint, msg_ts timestamp, "
                 "msg_partition int, msg_offset bigint, pos int, op string, row map<string,string>")
START = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)


def change(key, month, ord_, commit, offset, **cols):
    row = {"id": key, "m": ord_, **cols}
    return (key, month, ord_, commit, START + dt.timedelta(seconds=offset), 0, offset, 0, "upsert", row)


def frame(spark, rows):
    return spark.createDataFrame(rows, CHANGE_SCHEMA)


def snapshot(table):
    cols = table.meta().columns
    rows = row_map(table.snapshot(), cols).collect()
    return {(r["_lf_key"], r[table.options.partition_by[0]] if table.options.partition_by else None): r["row"]
            for r in rows}


def columns_of(rows):
    return sorted({k for r in rows for k in r[-1]})


def write(table, spark, batch_id, rows):
    table.write(frame(spark, rows), batch_id, columns_of(rows), commits=sorted({r[3] for r in rows}))


def test_event_time_upsert_late_update_loses(spark, workdir):
    t = KeyedTable(spark, os.path.join(workdir, "t"), TableOptions(write_mode="upsert"))
    write(t, spark, 0, [change("1", "202609", "b", 0, 1, v="new"), change("2", "202609", None, 0, 2, v="x")])
    write(t, spark, 1, [change("1", "202609", "a", 1, 3, v="stale"), change("2", "202609", None, 1, 4, v="y"),
                        change("3", "202608", "9", 1, 5), change("3", "202608", "10", 1, 6)])
    snap = snapshot(t)
    assert snap[("1", "202609")]["v"] == "new"          # a late update loses
    assert snap[("2", "202609")]["v"] == "y"            # two nulls count equal: incoming wins
    assert snap[("3", "202608")]["m"] == "9"            # text order: "9" beats "10"


def test_last_write_upsert_late_update_wins(spark, workdir):
    t = KeyedTable(spark, os.path.join(workdir, "t"), TableOptions(write_mode="upsert", conflict=LAST_WRITE))
    write(t, spark, 0, [change("1", "202609", "b", 0, 1, v="new")])
    write(t, spark, 1, [change("1", "202609", "a", 1, 3, v="late"), change("1", "202609", "0", 1, 4, v="older")])
    assert snapshot(t)[("1", "202609")]["v"] == "late"


def test_replayed_batch_changes_nothing(spark, workdir):
    for mode, kind in (("upsert", "cow"), ("upsert", "mor"), ("insert", "cow")):
        t = KeyedTable(spark, os.path.join(workdir, f"{mode}-{kind}"), TableOptions(write_mode=mode, table_type=kind))
        rows = [change("1", "202609", "b", 0, 1), change("2", "202609", "a", 0, 2)]
        assert write(t, spark, 0, rows) is None
        before = t.snapshot().count()
        assert t.write(frame(spark, rows), 0, columns_of(rows)) is False
        assert t.snapshot().count() == before


def test_merge_on_read_equals_copy_on_write_through_compaction(spark, workdir):
    cow = KeyedTable(spark, os.path.join(workdir, "cow"), TableOptions(write_mode="upsert"))
    mor = KeyedTable(spark, os.path.join(workdir, "mor"),
                     TableOptions(write_mode="upsert", table_type="mor", compact_every=2))
    batches = [[change("1", "202609", "a", 0, 1)], [change("1", "202609", "c", 1, 2), change("2", "202607", "a", 1, 3)],
               [change("1", "202609", "b", 2, 4)], [change("2", "202607", "b", 3, 5, extra="new column")]]
    for i, rows in enumerate(batches):
        write(cow, spark, i, rows)
        write(mor, spark, i, rows)
        assert snapshot(cow) == snapshot(mor)
    meta = mor.meta()
    assert (meta.commits, meta.compactions, len(meta.pending_commits)) == (4, 2, 0)
    assert snapshot(mor)[("2", "202607")]["extra"] == "new column"


def test_global_key_moves_row_and_drops_empty_partition(spark, workdir):
    t = KeyedTable(spark, os.path.join(workdir, "g"), TableOptions(write_mode="upsert", key_scope="global"))
    write(t, spark, 0, [change("1", "202608", "a", 0, 1)])
    write(t, spark, 1, [change("1", "202609", "b", 1, 2)])
    assert snapshot(t) == {("1", "202609"): {"id": "1", "m": "b"}}
    assert not os.path.exists(os.path.join(t.data_path, "year_month=202608"))


def test_partition_scoped_key_lives_in_each_month(spark, workdir):
    t = KeyedTable(spark, os.path.join(workdir, "p"), TableOptions(write_mode="upsert"))
    write(t, spark, 0, [change("1", "202608", "a", 0, 1)])
    write(t, spark, 1, [change("1", "202609", "b", 1, 2)])
    assert set(snapshot(t)) == {("1", "202608"), ("1", "202609")}


def test_bucketed_table_has_same_rows(spark, workdir):
    plain = KeyedTable(spark, os.path.join(workdir, "plain"), TableOptions(write_mode="upsert"))
    buck = KeyedTable(spark, os.path.join(workdir, "buck"), TableOptions(write_mode="upsert", buckets=3))
    rows = [change(str(k), "202609", str(k % 4), 0, k) for k in range(20)]
    for t in (plain, buck):
        write(t, spark, 0, rows)
        write(t, spark, 1, [change("5", "202609", "z", 1, 100)])
    assert snapshot(plain) == snapshot(buck)
    assert len(os.listdir(os.path.join(buck.data_path, "year_month=202609"))) <= 3


def test_case_clash_is_refused(spark, workdir):
    t = KeyedTable(spark, os.path.join(workdir, "c"), TableOptions(write_mode="upsert"))
    rows = [change("1", "202609", "a", 0, 1, Name="x", name="y")]
    with pytest.raises(SchemaConflict):
        write(t, spark, 0, rows)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("abc"), st.integers(0, 50)), min_size=1, max_size=12, unique_by=lambda x: x[1]),
       st.integers(1, 3))
def test_event_time_upsert_ignores_batch_order(spark, changes_, n_batches):
    """With distinct ordering values, batches in any order give the dict model's result."""
    import tempfile

    model = {}
    for key, o in changes_:
        if key not in model or o > model[key]:
            model[key] = o
    rows = [change(k, "202609", f"{o:03d}", 0, i) for i, (k, o) in enumerate(changes_)]
    t = KeyedTable(spark, tempfile.mkdtemp(prefix="lakefeed-prop-", dir="/tmp"), TableOptions(write_mode="upsert"))
    for b in range(n_batches):
        part = rows[b::n_batches]
        if part:
            write(t, spark, b, [r[:3] + (b,) + r[4:] for r in part])
    got = {k: int(v["m"]) for (k, _), v in snapshot(t).items()}
    assert got == model


def test_conflict_rules_are_named():
    assert {EVENT_TIME, LAST_WRITE} == {"event_time", "last_write"}


def test_spread_splits_hot_partition_and_keeps_rows(spark, workdir):
    from pyspark.sql import functions as F

    from lakefeed.sinks.keyed_table import spread_for_write

    # One hot partition ("h", 300 rows) among 20 small ones (5 rows each).
    rows = [("h", i) for i in range(300)] + [(f"p{j}", i) for j in range(20) for i in range(5)]
    df = spark.createDataFrame(rows, "part string, n int")
    counts = {tuple(r[:-1]): r[-1] for r in df.groupBy("part").count().collect()}
    out = spread_for_write(df, ["part"], counts, parallelism=8, rows_per_task=100)
    path = os.path.join(workdir, "spread")
    out.write.partitionBy("part").parquet(path)
    files = {d: len([f for f in os.listdir(os.path.join(path, d)) if f.endswith(".parquet")])
             for d in os.listdir(path) if d.startswith("part=")}
    assert files["part=h"] == 3 and all(n == 1 for d, n in files.items() if d != "part=h")
    assert spark.read.parquet(path).agg(F.count(F.lit(1))).first()[0] == len(rows)


def test_large_partition_is_written_by_all_tasks(spark):
    from lakefeed.sinks.keyed_table import spread_for_write

    df = spark.range(1000).selectExpr("id", "'a' AS part")
    tasks = lambda n_rows: spread_for_write(df, ["part"], {("a",): n_rows}, parallelism=8).rdd.getNumPartitions()
    assert [tasks(n) for n in (90_000, 800_000, 16_000_000)] == [1, 8, 16]
