"""Audits, histories and typed or bucketed tables of the sample feeds against brute-force models."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

import source_models
from lakefeed.plans.replication import UPSERT, arrival_batches
from lakefeed.streaming.bucketed import BucketedReplication
from lakefeed.streaming.jobs import specs_of
from models import written_changes
from test_cross_checks import assert_rows_match
from test_plans import latest


def same(found, expected):
    found, expected = list(found), list(expected)
    assert set(found) == set(expected) and len(found) == len(expected) and found


def millis(t):
    return None if t is None else round(t.astimezone(dt.timezone.utc).timestamp() * 1000)


def test_bucketed_merge_leaves_stored_rows_in_place(spark, small_dir, workdir, capsys):
    specs = specs_of(spark.read.parquet(f"{small_dir}/table_specs.parquet"), "canal")
    job = BucketedReplication(spark, "canal", specs, workdir, UPSERT, catalog=f"buckets_{workdir[-8:].replace('-', '_')}", buckets=4)
    for number, batch in enumerate(arrival_batches(spark, small_dir, "canal")):
        job.apply(batch, number)
    job.apply(batch, number + 1)  # merged again: nothing changes
    assert_rows_match(job.read_tables().collect(), latest(written_changes(pq, small_dir, ("canal",))))
    table = job.bucketed(specs[0])
    table.merged(table.read(), ["202609"]).explain()
    stored = capsys.readouterr().out.split("Union")[1].split("\n")
    assert "FileScan" in stored[1] and "Bucketed: true" in stored[1]
