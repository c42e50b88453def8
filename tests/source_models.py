"""Brute-force Python models of audits and source-ordered replication, message by message."""

import datetime as dt
import json
import re
from decimal import Decimal

from models import iso_month, sql_month, text_of

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _texts(image):
    return {k: text_of(v) for k, v in image.items() if v is not None}


def changes(pq, data_dir):
    """Changes of listed tables, deletes included, with both images; key and times as sent."""
    specs = {(s["feed"], s["database_name"], s["table_name"]): s for s in pq.read_table(f"{data_dir}/table_specs.parquet").to_pylist()}
    for feed in ("debezium", "canal"):
        messages = {(m["topic"], m["partition"], m["offset"]): m for m in pq.read_table(f"{data_dir}/{feed}_feed.parquet").to_pylist()}
        for m in messages.values():
            try:
                doc = json.loads(m["value"].decode("utf-8"), parse_float=Decimal)
            except (AttributeError, UnicodeDecodeError, ValueError):
                continue
            if not isinstance(doc, dict):
                continue
            if feed == "debezium":
                source, op = doc.get("source"), doc.get("op")
                if not isinstance(op, str) or not isinstance(source, dict):
                    continue
                place, at = (source.get("db"), source.get("table")), source.get("ts_ms")
                before, after = (doc.get(k) if isinstance(doc.get(k), dict) else None for k in ("before", "after"))
                if op not in ("c", "r", "u", "d") or (before if op == "d" else after) is None:
                    continue
                images = [(0, before, None if op == "d" else after)]
                at = int(at) if re.fullmatch("-?[0-9]+", str(at)) else None
            else:
                op = {"INSERT": "c", "UPDATE": "u", "DELETE": "d"}.get(doc.get("type"))
                if op is None or not isinstance(doc.get("table"), str) or not isinstance(doc.get("data"), list) or doc.get("isDdl") is True:
                    continue
                place, at, old = (doc.get("database"), doc["table"]), doc.get("es"), doc.get("old") or []
                images = [(i, row if op == "d" else old[i] if i < len(old) else None, None if op == "d" else row) for i, row in enumerate(doc["data"])]
            spec = specs.get((feed, *place))
            for pos, before, after in images if spec else []:
                row = before if after is None else after
                yield {"feed": feed, "place": place, "op": op, "at": at, "before": before, "after": after, "key": text_of(row.get(spec["record_key"])),
                       "time": text_of(row.get(spec["partition_time_column"])), "topic": m["topic"], "partition": m["partition"],
                       "offset": m["offset"], "pos": pos, "seq": (m["timestamp"], m["partition"], m["offset"], pos)}


def lost_changes(pq, data_dir):
    histories = {}
    for c in changes(pq, data_dir):
        if c["feed"] == "debezium" and c["key"]:
            histories.setdefault((c["topic"], c["partition"], c["place"], c["key"]), []).append(c)
    for (_, partition, place, key), own in histories.items():
        own.sort(key=lambda c: c["offset"])
        for last, c in zip(own, own[1:]):
            if c["before"] is not None and (last["after"] is None or _texts(c["before"]) != _texts(last["after"])):
                yield (partition, c["offset"], *place, key, last["offset"])


def field_changes(pq, data_dir):
    for c in changes(pq, data_dir):
        if c["op"] == "u" and c["before"] is not None:
            old, new = _texts(c["before"]), _texts(c["after"])
            for name in set(c["before"]) | (set(c["after"]) if c["feed"] == "debezium" else set()):
                if old.get(name) != new.get(name):
                    yield (c["feed"], c["partition"], c["offset"], c["pos"], *c["place"], c["key"], name, old.get(name), new.get(name))


def strict_stops(pq, data_dir):
    found = {}
    for c in changes(pq, data_dir):
        month = (iso_month if c["feed"] == "debezium" else sql_month)(c["time"])
        if c["op"] != "d" and month is None:
            slot = c["seq"][0].replace(tzinfo=dt.timezone.utc).timestamp() // 600 * 600
            found.setdefault((c["feed"], slot, *c["place"]), []).append((c["seq"], c["time"]))
    for group, bad in found.items():
        seq, time = min(bad, key=lambda b: b[0])
        yield (*group, len(bad), *seq[1:], time)


def versions(pq, data_dir):
    """(feed, database, table, key, from, to, row) in epoch milliseconds."""
    best = {}
    for c in sorted(changes(pq, data_dir), key=lambda c: c["seq"]):
        if c["key"] and isinstance(c["at"], int):
            best.setdefault((c["feed"], *c["place"], c["key"]), {})[c["at"]] = c
    for group, own in best.items():
        times = sorted(own)
        for at, to in zip(times, [*times[1:], None]):
            if own[at]["after"] is not None:
                yield (*group, at, to, tuple(sorted(_texts(own[at]["after"]).items())))
