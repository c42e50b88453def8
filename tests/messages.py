"""Made-up topic messages for tests."""

import datetime as dt

MESSAGE_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
)


def make_messages(spark, payloads, topic="t", start=None):
    """Messages with Kafka's columns from (partition, offset, seconds, payload) tuples.

    ``payload`` is bytes, str (encoded as UTF-8) or None.
    """
    base = start or dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)
    rows = []
    for part, off, secs, payload in payloads:
        value = payload.encode("utf-8") if isinstance(payload, str) else payload
        rows.append((None, value, topic, part, off, base + dt.timedelta(seconds=secs), 0))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)
