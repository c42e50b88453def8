"""Brute-force Python models of the change-feed rules, for comparing with plans.

Every function reads the Parquet tables with pyarrow and applies the rules
message by message, sharing no code with the Spark implementation.
"""

import datetime as dt
import json
from decimal import Decimal


def text_of(v):
    """A JSON value as text: strings as is, numbers as written, objects as compact JSON."""
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False, default=str)
    return str(v)


def _month(t, fmt, length, sep_at, sep):
    if not isinstance(t, str) or len(t) != length or t[sep_at] != sep or not t[:4].isdigit():
        return None
    try:
        stamp = dt.datetime.strptime(t, fmt)
    except ValueError:
        return None
    return f"{stamp.year:04d}{stamp.month:02d}"


def iso_month(t):
    return _month(t, "%Y-%m-%dT%H:%M:%SZ", 20, 10, "T")


def sql_month(t):
    return _month(t, "%Y-%m-%d %H:%M:%S", 19, 10, " ")


def written_changes(pq, data_dir, feeds=("debezium", "canal")):
    """Inserts and upserts of listed tables with a key and a valid month, in any order."""
    specs = pq.read_table(f"{data_dir}/table_specs.parquet").to_pylist()
    by_table = {(s["feed"], s["database_name"], s["table_name"]): s for s in specs}
    out = []
    for feed in feeds:
        seen = set()
        for m in pq.read_table(f"{data_dir}/{feed}_feed.parquet").to_pylist():
            pos = (m["topic"], m["partition"], m["offset"])
            if pos in seen or m["value"] is None:
                continue
            seen.add(pos)
            try:
                doc = json.loads(m["value"].decode("utf-8"), parse_float=Decimal)
            except (UnicodeDecodeError, ValueError):
                continue
            if not isinstance(doc, dict):
                continue
            if feed == "debezium":
                src = doc.get("source")
                if not isinstance(doc.get("op"), str) or not isinstance(src, dict):
                    continue
                if src.get("db") is None or src.get("table") is None:
                    continue
                if doc["op"] not in ("c", "r", "u") or not isinstance(doc.get("after"), dict):
                    continue
                images, db, table = [(0, doc["after"])], src["db"], src["table"]
            else:
                if not isinstance(doc.get("table"), str) or doc.get("type") not in ("INSERT", "UPDATE"):
                    continue
                if not isinstance(doc.get("data"), list) or doc.get("isDdl") is True:
                    continue
                images, db, table = list(enumerate(doc["data"])), doc.get("database"), doc["table"]
            spec = by_table.get((feed, db, table))
            if spec is None:
                continue
            month_of = iso_month if feed == "debezium" else sql_month
            for i, image in images:
                row = {k: text_of(v) for k, v in image.items()}
                key, month = row.get(spec["record_key"]), month_of(row.get(spec["partition_time_column"]))
                if not key or month is None:
                    continue
                out.append(dict(db=db, table=table, key=key, month=month, ord=row.get(spec["precombine_key"]),
                                row=row, seq=(m["timestamp"], m["partition"], m["offset"], i)))
    return out
