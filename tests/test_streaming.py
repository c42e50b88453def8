"""A real stream over a landing folder: one file per trigger, then a restart.

The messages are made up for the test.
"""

import json
import os

from messages import make_messages

from lakefeed.sinks.keyed_table import TableOptions
from lakefeed.sources.topics import topic_stream
from lakefeed.streaming.jobs import CdcReplication, run_stream, stream_identity

SPEC = dict(spec_id=1, feed="debezium", database_name="db", table_name="t", record_key="id",
            precombine_key="mt", partition_time_column="ct", partition_field="year_month")


def _event(key, version, seconds):
    # A made-up Debezium update: version v of row `key`, modified v seconds after creation.
    return json.dumps({"after": {"id": key, "v": str(version), "ct": "2026-09-01T00:00:00Z",
                                 "mt": f"2026-09-01T00:00:{version:02d}Z"},
                       "source": {"db": "db", "table": "t"}, "op": "u"})


def _land(spark, folder, name, rows):
    make_messages(spark, rows).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _run(spark, job, landing, checkpoint):
    job.stream_id = stream_identity(spark, checkpoint)
    files = os.path.join(landing, "*")
    run_stream(topic_stream(spark, files, max_files_per_trigger=1), job.process, checkpoint,
               available_now=True).awaitTermination()


def test_stream_resumes_after_restart(spark, workdir):
    landing, base, checkpoint = (os.path.join(workdir, d) for d in ("landing", "lake", "checkpoint"))
    # Three files: keys 1..3 get versions 1..3, one version per file, offsets increasing.
    for v in (1, 2, 3):
        _land(spark, landing, f"part{v}", [(0, 10 * v + k, v, _event(str(k), v, v)) for k in (1, 2, 3)])
    job = CdcReplication(spark, "debezium", [SPEC], base, TableOptions(write_mode="upsert"))
    _run(spark, job, landing, checkpoint)
    assert {r["record_key"]: r["row"]["v"] for r in job.read_tables().collect()} == {"1": "3", "2": "3", "3": "3"}
    assert sorted(r["_lf_batch"] for r in job.read_audit().collect()) == [0, 1, 2]

    # A fourth file lands; the restarted stream reads only it.
    _land(spark, landing, "part4", [(0, 100, 4, _event("1", 4, 4)), (0, 101, 4, _event("4", 1, 4))])
    _run(spark, job, landing, checkpoint)
    rows = {r["record_key"]: r["row"]["v"] for r in job.read_tables().collect()}
    assert rows == {"1": "4", "2": "3", "3": "3", "4": "1"}
    assert sorted(r["_lf_batch"] for r in job.read_audit().collect()) == [0, 1, 2, 3]
