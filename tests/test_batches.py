"""Tables fed in several batches must equal those fed in one."""

import pytest

from messages import make_messages
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakefeed.sinks.keyed_table import KeyedTable, TableOptions
from lakefeed.streaming.jobs import CLOCK, CdcReplication, EventLoad, RejectedInput, stream_identity

SPEC = {"spec_id": 1, "feed": "debezium", "database_name": "shop", "table_name": "item", "record_key": "id",
        "precombine_key": "modify_time", "partition_time_column": "create_time", "partition_field": "year_month"}


def change(key, version, month=9):
    """An update event of an item, made up for these tests."""
    import json

    time = f"2026-{month:02d}-01T00:00:{version:02d}Z"
    row = {"id": str(key), "v": str(version), "create_time": f"2026-{month:02d}-01T00:00:00Z", "modify_time": time}
    return json.dumps({"before": None, "after": row, "op": "u", "source": {"db": "shop", "table": "item"}, "ts_ms": 1})


def job(spark, folder, **options):
    return CdcReplication(spark, "debezium", [SPEC], f"{folder}/tables", TableOptions(**options), commit_slot_seconds=600)


def rows(replication):
    return sorted((r.record_key, r.row["v"]) for r in replication.read_tables().collect())


@pytest.mark.parametrize("every", [1, 2, 20])
def test_slot_returning_in_a_later_batch_is_read_and_compacted(spark, workdir, every):
    first = [(0, i, i * 400, change(i, 1)) for i in range(6)]
    second = [(1, i, i * 400, change(i + 3, 2)) for i in range(6)]
    mor = job(spark, workdir, write_mode="upsert", table_type="mor", compact_every=every)
    mor.process(make_messages(spark, first), 0)
    mor.process(make_messages(spark, second), 1)
    assert rows(mor) == [(str(i), "1" if i < 3 else "2") for i in range(9)]
    table = mor.table(SPEC)
    meta = table.meta()
    assert (meta.commits, meta.n_pending) == (4, 4 % every)
    table.compact(force=True)
    assert table.meta().n_pending == 0 and rows(mor) == [(str(i), "1" if i < 3 else "2") for i in range(9)]


def test_message_delivered_in_two_batches_is_appended_once(spark, workdir):
    append = job(spark, workdir, write_mode="insert")
    messages = [(0, i, i, change(i, 1)) for i in range(3)]
    append.process(make_messages(spark, messages), 0)
    append.process(make_messages(spark, [*messages, (0, 3, 3, change(1, 2))]), 1)
    assert rows(append) == [("0", "1"), ("1", "1"), ("1", "2"), ("2", "1")]


def test_repeated_message_is_looked_up_in_its_own_partition_only(spark, workdir, monkeypatch):
    replication = job(spark, workdir, write_mode="insert")
    replication.process(make_messages(spark, [(0, 0, 0, change(1, 1, 8)), (0, 1, 0, change(2, 1, 9))]), 0)
    with monkeypatch.context() as m:
        m.setattr(KeyedTable, "read_base", lambda *_: pytest.fail("the whole table was read"))
        replication.process(make_messages(spark, [(0, 1, 0, change(2, 1, 9)), (0, 2, 0, change(3, 1, 7))]), 1)
    assert replication.read_tables().count() == 3


def test_audit_has_one_row_per_slot_over_batches(spark, workdir):
    upsert = job(spark, workdir, write_mode="upsert")
    upsert.process(make_messages(spark, [(0, 0, 0, change(1, 1))]), 0)
    upsert.process(make_messages(spark, [(0, 1, 5, change(1, 2)), (0, 2, 700, change(2, 1))]), 1)
    assert sorted(r.n_in for r in upsert.read_audit().collect()) == [1, 2]
    assert upsert.read_writes().count() == 2


def test_retention_keeps_what_two_commits_need_and_refuses_older_reads(spark, workdir):
    mor = job(spark, workdir, write_mode="upsert", table_type="mor", compact_every=1, keep_commits=2)
    for batch in range(4):
        mor.process(make_messages(spark, [(0, batch, batch * 600, change(1, batch))]), batch)
    table = mor.table(SPEC)
    commits = sorted(r[0] for r in table.read_log().select("_lf_commit").collect())
    assert len(commits) == 2 and rows(mor) == [("1", "3")]
    assert [r["v"] for r in table.snapshot(as_of_commit=commits[0]).collect()] == ["2"]
    with pytest.raises(ValueError, match="no longer kept"):
        table.snapshot(as_of_commit=commits[0] - 1)


@pytest.mark.parametrize("options", [
    dict(write_mode="insert"),
    dict(write_mode="upsert"),
    dict(write_mode="upsert", conflict="last_write"),
    dict(write_mode="upsert", table_type="mor", compact_every=1),
    dict(write_mode="upsert", table_type="mor", conflict="last_write"),
])
def test_replay_after_the_last_write_changes_nothing(spark, workdir, options):
    once, twice = job(spark, f"{workdir}/once", **options), job(spark, f"{workdir}/twice", **options)
    batches = [[(0, 0, 0, change(1, 5)), (0, 1, 700, change(2, 1))], [(0, 2, 1400, change(1, 3)), (0, 3, 1500, change(3, 1))]]
    for batch_id, batch in enumerate(batches):
        once.process(make_messages(spark, batch), batch_id)
        twice.apply(make_messages(spark, batch), batch_id)  # stopped before the batch was marked as finished
        twice.process(make_messages(spark, batch), batch_id)
    assert rows(once) == rows(twice) and len(rows(once)) >= 3
    assert sum(r.n_in for r in twice.read_audit().collect()) == 4


def test_strict_job_stops_before_any_write(spark, workdir):
    bad = change(2, 1).replace("2026-09-01T00:00:00Z", "2026-02-30T00:00:00Z")  # no such day
    strict = job(spark, workdir, write_mode="upsert")
    strict.on_error = "fail"
    with pytest.raises(RejectedInput, match="offset 1"):
        strict.process(make_messages(spark, [(0, 0, 0, change(1, 1)), (0, 1, 1, bad)]), 0)
    assert rows(strict) == []


def test_checkpoint_of_another_feed_is_refused(spark, workdir):
    first = stream_identity(spark, f"{workdir}/checkpoint", "debezium")
    assert stream_identity(spark, f"{workdir}/checkpoint", "debezium") == first
    with pytest.raises(RuntimeError, match="stream of debezium"):
        stream_identity(spark, f"{workdir}/checkpoint", "canal")


@pytest.mark.parametrize("options", [dict(write_mode="insert"), dict(write_mode="upsert"), dict(write_mode="upsert", table_type="mor")])
def test_partition_values_read_back_as_sent(spark, workdir, options):
    values = ["", None, "\x01", " a ", "a/b=c"]
    table = KeyedTable(spark, f"{workdir}/table", TableOptions(partition_by=("site",), **options))
    for batch in range(2):
        sent = spark.createDataFrame(
            [(f"{batch}-{i}", {"v": "1"}, "1", batch, i, 0, "insert", v) for i, v in enumerate(values)],
            "record_key string, row map<string,string>, ord string, commit long, msg_offset long, pos int, op string, site string")
        table.write(sent.selectExpr("*", "timestamp_seconds(0) as msg_ts", "%d as msg_partition" % batch), batch, ["v"])
    got = {(r["_lf_key"], r["site"]) for r in table.snapshot().collect()}
    assert got == {(f"{batch}-{i}", v) for batch in range(2) for i, v in enumerate(values)}


def test_topics_with_equal_offsets_keep_all_rows(spark, workdir):
    append = job(spark, workdir, write_mode="insert")
    first, second = ([(0, i, i, change(i, v)) for i in range(3)] for v in (1, 2))
    append.process(make_messages(spark, first, topic="a"), 0)
    append.process(make_messages(spark, second, topic="b"), 1)
    both = make_messages(spark, [*first, (0, 3, 3, change(3, 3))], topic="a").unionByName(make_messages(spark, second, topic="b"))
    append.process(both, 2)  # all but one message again
    assert rows(append) == [("0", "1"), ("0", "2"), ("1", "1"), ("1", "2"), ("2", "1"), ("2", "2"), ("3", "3")]


def test_event_load_of_several_topics(spark, workdir):
    schema = T.StructType.fromDDL("mmid string, timestamp bigint")
    load = EventLoad(spark, workdir, schema, TableOptions(partition_by=("logday",), write_mode="insert", ord_type="bigint"),
                     topics=("a", "b"))
    events = [(0, i, i, f'{{"mmid": "m{i}", "timestamp": {i}}}') for i in range(4)]  # made up
    clock = F.lit("2026-09-01").cast("timestamp")
    for batch, (topic, some) in enumerate([("a", events[:2]), ("b", events[:3]), ("a", events), ("c", events), ("b", [(0, 3, 3, "{")])]):
        load.process(make_messages(spark, some, topic=topic).withColumn(CLOCK, clock), batch)
    found = sorted((r.msg_topic, r.msg_offset, r.mmid) for r in load.read_table().collect())
    assert found == [("a", i, f"m{i}") for i in range(4)] + [("b", i, f"m{i}") for i in range(3)]
    assert [(r.msg_topic, r.msg_offset, r.reason) for r in load.read_quarantine().collect()] == [("b", 3, "malformed")]


def test_decoded_messages_are_let_go_before_tables_are_written(spark, workdir, monkeypatch):
    replication, held = job(spark, workdir, write_mode="upsert"), []
    decode, write = CdcReplication.decode, KeyedTable.write
    monkeypatch.setattr(CdcReplication, "decode", lambda *args: held.append(decode(*args)) or held[-1])
    monkeypatch.setattr(KeyedTable, "write", lambda *args, **named: held.append(held[0].storageLevel) or write(*args, **named))
    replication.process(make_messages(spark, [(0, 0, 0, change(1, 1)), (0, 1, 700, change(2, 1)), (0, 2, 700, "{")]), 0)
    assert [(level.useMemory, level.useDisk) for level in held[1:]] == [(False, False)]
    assert sorted((r.n_in, r.n_kept, r.n_rejected) for r in replication.read_audit().collect()) == [(1, 1, 0), (2, 1, 1)]
