"""Tables registered in the session catalog must read by name as they do by path; all changes are made up."""

import uuid

import pytest

from messages import make_messages
from test_batches import SPEC, change

from lakefeed.sinks.catalog import ForeignTable, register
from lakefeed.sinks.keyed_table import TableOptions
from lakefeed.streaming.jobs import CdcReplication


@pytest.mark.parametrize("options", [{}, {"key_scope": "global"}])
def test_merge_on_read_by_name(spark, workdir, options):
    spec = SPEC | {"database_name": f"db_{uuid.uuid4().hex[:8]}"}
    job = CdcReplication(spark, "debezium", [spec], workdir, TableOptions(write_mode="upsert", table_type="mor", compact_every=2, **options),
                         register_catalog=True)
    name = f"{spec['database_name']}.item"
    sent = [[(1, 1, 8), (2, 1, 9)], [(1, 2, 8), (3, 1, 9)], [(1, 3, 8), (4, 1, 10), (2, 2, 10)], [(3, 2, 9)]]
    offset = 0
    for number, batch in enumerate(sent):
        rows = []
        for key, version, month in batch:
            text = change(key, version, month).replace('"shop"', f'"{spec["database_name"]}"')
            rows.append((0, offset, offset, text if number < 2 else text.replace('"v"', '"late": "x", "v"')))
            offset += 1
        job.process(make_messages(spark, rows), number)
        by_name = sorted((r.id, r.v) for r in spark.table(name).collect())
        assert by_name == sorted((r.record_key, r.row["v"]) for r in job.read_tables().collect())
    assert job.table(spec).meta().compactions and "x" in {r.late for r in spark.table(name).collect()}
    before = spark.table(name).collect()
    register(spark, job.table(spec), spec["database_name"], "item")
    assert sorted(spark.table(name).collect(), key=str) == sorted(before, key=str)


def test_foreign_tables_stay(spark, workdir):
    database = f"db_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{workdir}/db'")
    spark.sql(f"CREATE TABLE {database}.item (a int) USING parquet")
    for kind in ("mor", "cow"):
        job = CdcReplication(spark, "debezium", [SPEC | {"database_name": database}], f"{workdir}/{kind}",
                             TableOptions(write_mode="upsert", table_type=kind), register_catalog=True)
        with pytest.raises(ForeignTable):
            job.process(make_messages(spark, [(0, 0, 0, change(1, 1).replace('"shop"', f'"{database}"'))]), 0)
    assert spark.table(f"{database}.item").columns == ["a"]
