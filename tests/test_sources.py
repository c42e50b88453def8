"""Start positions from a consumer group's committed offsets."""

import json

from messages import make_messages

from lakefeed.sources.topics import dedupe_redeliveries, from_committed, starting_offsets_json


def test_start_from_committed_offsets(spark):
    msgs = make_messages(spark, [(p, o, o, "{}") for p in (0, 1, 2) for o in range(5)], topic="t")
    offsets = spark.createDataFrame(
        [("g", "t", 0, 3), ("g", "t", 0, 3), ("g", "t", 1, 5), ("other", "t", 2, 4)],
        "group_id string, topic string, partition int, committed_offset bigint")
    got = sorted((r["partition"], r["offset"]) for r in from_committed(msgs, offsets, "g").collect())
    # Partition 0 from offset 3, partition 1 fully read, partition 2 has no commit: from the start.
    assert got == [(0, 3), (0, 4)] + [(2, o) for o in range(5)]
    assert json.loads(starting_offsets_json(offsets, "g", {"t": 3})) == {"t": {"0": 3, "1": 5, "2": -2}}


def test_redeliveries_collapse_and_spread(spark):
    msgs = make_messages(spark, [(0, 1, 0, "a"), (0, 1, 0, "a"), (0, 2, 1, "b")])
    out = dedupe_redeliveries(msgs, partitions=4)
    assert out.count() == 2 and out.rdd.getNumPartitions() == 4
