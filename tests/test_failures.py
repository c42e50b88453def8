"""Failures in the middle of a batch: half-published tables and failed writes."""

import json
import os

import pytest
from messages import make_messages

from lakefeed.sinks.keyed_table import KeyedTable, TableOptions
from lakefeed.streaming.jobs import CdcReplication
from test_tables import change, snapshot, write


def test_crash_during_publish_is_finished_by_replay(spark, workdir, monkeypatch):
    t = KeyedTable(spark, os.path.join(workdir, "t"), TableOptions(write_mode="upsert"))
    write(t, spark, 0, [change("1", "202607", "a", 0, 1), change("2", "202608", "a", 0, 2)])
    batch = [change("1", "202607", "b", 1, 3), change("2", "202608", "b", 1, 4), change("3", "202609", "b", 1, 5)]
    original = KeyedTable._publish

    def publish_one_then_fail(self, stage, plan):
        original(self, stage, {**plan, "publish": plan["publish"][:1], "drop": []})
        raise RuntimeError("lost the driver while publishing")

    monkeypatch.setattr(KeyedTable, "_publish", publish_one_then_fail)
    with pytest.raises(RuntimeError):
        write(t, spark, 1, batch)
    monkeypatch.setattr(KeyedTable, "_publish", original)
    write(t, spark, 1, batch)
    assert {k: v["m"] for k, v in snapshot(t).items()} == {
        ("1", "202607"): "b", ("2", "202608"): "b", ("3", "202609"): "b"}


def _message(db, table, key, when):
    # A made-up Debezium change event.
    return json.dumps({"before": None, "after": {"id": key, "ct": when, "mt": when},
                       "source": {"db": db, "table": table}, "op": "c", "ts_ms": 1})


def test_failed_table_write_fails_the_batch(spark, workdir):
    specs = [dict(spec_id=i, feed="debezium", database_name="db", table_name=f"t{i}", record_key="id",
                  precombine_key="mt", partition_time_column="ct", partition_field="year_month") for i in (1, 2, 3)]
    job = CdcReplication(spark, "debezium", specs, os.path.join(workdir, "lake"),
                         TableOptions(write_mode="upsert"), concurrent=True)

    def fail_t2(batch_id, table):
        if table == "db.t2":
            raise RuntimeError("write to db.t2 failed")

    job.after_table_write = fail_t2
    msgs = make_messages(spark, [(0, i, i, _message("db", f"t{i % 3 + 1}", str(i), "2026-09-01T00:00:00Z"))
                                 for i in range(6)])
    with pytest.raises(RuntimeError, match="db.t2"):
        job.process(msgs, 0)
    job.after_table_write = None
    job.process(msgs, 0)
    assert job.read_tables().count() == 6


def test_tables_refuse_another_stream(spark, workdir):
    t = KeyedTable(spark, os.path.join(workdir, "s"), TableOptions(write_mode="upsert"))
    rows = [change("1", "202609", "a", 0, 1)]
    from test_tables import columns_of, frame

    t.write(frame(spark, rows), 0, columns_of(rows), stream_id="first")
    with pytest.raises(RuntimeError, match="belongs to stream"):
        t.write(frame(spark, rows), 1, columns_of(rows), stream_id="second")


def test_job_skips_finished_batch_and_refuses_another_stream(spark, workdir):
    specs = [dict(spec_id=1, feed="debezium", database_name="db", table_name="t1", record_key="id",
                  precombine_key="mt", partition_time_column="ct", partition_field="year_month")]
    base = os.path.join(workdir, "lake")
    msgs = make_messages(spark, [(0, 0, 0, _message("db", "t1", "1", "2026-09-01T00:00:00Z"))])
    job = CdcReplication(spark, "debezium", specs, base, TableOptions(write_mode="insert"), stream_id="first")
    job.process(msgs, 0)
    job.after_table_write = lambda batch_id, table: pytest.fail("a finished batch was written again")
    job.process(msgs, 0)
    assert job.read_tables().count() == 1
    other = CdcReplication(spark, "debezium", specs, base, TableOptions(write_mode="insert"), stream_id="second")
    with pytest.raises(RuntimeError, match="belongs to stream"):
        other.process(msgs, 0)
