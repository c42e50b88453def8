"""Mirrors, version histories and change feeds against a plain model, however the feed is cut into batches.

All changes are made up; source times, arrival and offsets disagree on purpose.
"""

import json
import random

import pytest

from messages import make_messages

from lakefeed.sinks.keyed_table import TableOptions, row_map
from lakefeed.streaming.jobs import CdcReplication

SPEC = {"spec_id": 1, "feed": "debezium", "database_name": "shop", "table_name": "item", "record_key": "id",
        "precombine_key": "modify_time", "partition_time_column": "create_time", "partition_field": "year_month"}
DAY = 86_400_000


def made_up_changes(seed, count=60):
    """(offset, arrival, key, op, source time, value) of few keys, with equal source times and late arrivals."""
    rng = random.Random(seed)
    return [(i, i * 7000, f"k{rng.randrange(5)}", rng.choice("cuuud"), 1_788_000_000_000 + rng.randrange(40) * DAY, str(i)) for i in range(count)]


def message(offset, arrival, key, op, at, value):
    image = {"id": key, "v": value, "empty": None, "create_time": "2026-09-01T00:00:00Z",
             "modify_time": f"2026-09-01T00:00:{at // DAY % 60:02d}Z"}
    doc = {"before": image if op == "d" else None, "after": None if op == "d" else image, "op": op,
           "source": {"db": "shop", "table": "item", "ts_ms": str(at) if offset % 2 else at}}
    return (offset % 2, offset, arrival, json.dumps(doc))


def batches(changes, cuts, seed):
    """The changes dealt to batches at random, so that later batches hold earlier messages too."""
    rng = random.Random(seed)
    out = [[] for _ in range(cuts)]
    for c in changes:
        out[rng.randrange(cuts)].append(message(*c))
    return [b for b in out if b]


def versions(changes):
    """(key, from, to, value) by the rules: per key and source time the last message counts; a delete only ends a version."""
    best = {(key, at): (arrival, offset % 2, offset, op, value) for offset, arrival, key, op, at, value in sorted(changes, key=lambda c: c[1])}
    out = set()
    for (key, at), (*_, op, value) in best.items():
        later = [t for k, t in best if k == key and t > at]
        if op != "d":
            out.add((key, at, min(later, default=None), value))
    return out


def test_change_feed_of_each_commit(spark, workdir):
    changes = [c for c in made_up_changes(9, 40) if c[3] != "d"]
    job = CdcReplication(spark, "debezium", [SPEC], workdir, TableOptions(write_mode="upsert", table_type="mor", compact_every=2),
                         commit_slot_seconds=21600)
    for number, batch in enumerate(batches(changes, 2, 1)):
        job.process(make_messages(spark, batch), number)
    base = 1_788_220_800 // 21600  # the slot of the first arrival
    best, expected = {}, {}
    for offset, arrival, key, _, at, value in changes:
        rank, commit = (at // DAY % 60, arrival), base + arrival // 21600
        if key not in best or rank > best[key][0]:
            expected[key, commit] = ("update" if any(k == key and c < commit for k, c in expected) else "insert", value)
            best[key] = (rank, value)
    table = job.table(SPEC)
    read = lambda after=None: {(r["_lf_key"], r["_lf_commit"]): (r["change"], r["row"]["v"]) for r in row_map(
        table.changes(after), table.meta().columns).collect()}
    found = read()
    assert found == expected
    some = sorted({c for _, c in expected})[1]
    assert read(some) == {k: v for k, v in expected.items() if k[1] > some}
