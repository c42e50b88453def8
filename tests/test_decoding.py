"""Decoding of Debezium and Canal messages, including malformed ones.

All messages below are made up for the tests.
"""

import json

from messages import make_messages
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakefeed.functions.payload import json_object
from lakefeed.operators import canal, changes, debezium
from lakefeed.sources.topics import with_position


def _deb(op="u", after=None, db="shop", table="item", extra=None):
    doc = {"before": None, "after": after if after is not None else {"id": 1, "v": "a"},
           "source": {"db": db, "table": table, "ts_ms": 1}, "op": op, "ts_ms": 5, "transaction": None}
    doc.update(extra or {})
    return json.dumps(doc)


def decode_debezium(spark, payloads):
    msgs = with_position(make_messages(spark, [(0, i, i, p) for i, p in enumerate(payloads)]))
    return {r["msg_offset"]: r for r in debezium.decode(msgs).collect()}


def test_debezium_reject_reasons(spark):
    payloads = [
        None,                                   # null
        "",                                     # empty
        "  \n ",                                # white space only
        '{"before":null,"after":{"id":1',       # truncated
        "null",                                 # literal null
        b"\xff\xfe{}",                           # not UTF-8
        json.dumps({"schema": {}, "payload": json.loads(_deb())}),  # wrapped envelope
        _deb(extra={"op": None}),               # null op
        _deb(extra={"op": 7}),                  # op not text
        _deb(extra={"source": {"table": "item"}}),  # no db
        _deb(op="t"),                           # unknown op: valid
        "  " + _deb(extra={"extra_field": {"x": 1}}) + "\n",  # unknown field, white space: valid
        '[1, 2]',                               # not an object
        _deb() + " trailing",                   # an object followed by text
    ]
    got = decode_debezium(spark, payloads)
    reasons = [got[i]["reason"] for i in range(len(payloads))]
    assert reasons == ["null", "empty", "empty", "unparsable", "unparsable", "unparsable", "no_op", "no_op",
                       "no_op", "no_source", None, None, "unparsable", "unparsable"]


def test_debezium_values_become_text(spark):
    after = {"id": 7, "price": "PRICE", "flag": True, "attrs": {"k": [1, 2]}, "none": None,
             "name": "  Mixed Case  "}
    raw = _deb(after=after).replace('"PRICE"', "12345678901234567890.123")
    got = decode_debezium(spark, [raw])[0]
    assert got["after"] == {"id": "7", "price": "12345678901234567890.123", "flag": "true",
                            "attrs": '{"k":[1,2]}', "none": None, "name": "  Mixed Case  "}


def test_debezium_change_filter_and_ops(spark):
    payloads = [_deb(op="c"), _deb(op="r"), _deb(op="u"), _deb(op="d"), _deb(op="U"),
                _deb(op="u", extra={"after": None})]
    msgs = with_position(make_messages(spark, [(0, i, i, p) for i, p in enumerate(payloads)]))
    decoded = debezium.decode(msgs)
    kept = {r["msg_offset"]: r["op"] for r in debezium.after_image(decoded).collect()}
    assert kept == {0: "insert", 1: "insert", 2: "upsert"}
    ops = {r["msg_offset"]: r["n"] for r in debezium.valid(decoded).select(
        "msg_offset", debezium.normalize_op(F.col("op")).alias("n")).collect()}
    assert ops == {0: "insert", 1: "insert", 2: "upsert", 3: "delete", 4: None, 5: "upsert"}


def _canal(type_="INSERT", data=None, table="account", is_ddl=False, drop=()):
    doc = {"data": data if data is not None else [{"id": "1", "v": None}], "database": "ledger", "es": 1,
           "id": 2, "isDdl": is_ddl, "mysqlType": {"id": "bigint"}, "old": None, "pkNames": ["id"], "sql": "",
           "sqlType": {"id": -5}, "table": table, "ts": 3, "type": type_}
    for k in drop:
        doc.pop(k)
    return json.dumps(doc)


def test_canal_filters_and_explode(spark):
    payloads = [
        _canal(data=[{"id": "1", "v": None}, {"id": "2", "v": "x"}]),  # two rows
        _canal(type_="UPDATE"),
        _canal(type_="DELETE"),
        _canal(type_="update"),                       # lower case: dropped
        _canal(type_="ALTER", is_ddl=True),           # DDL: dropped
        json.dumps({"data": None, "table": "", "type": "INSERT", "isDdl": False}),  # heartbeat
        _canal(drop=("isDdl",)),                      # missing isDdl counts as false
        _canal(data=[]),                              # empty list: kept, no rows
        _canal(drop=("table",)),                      # no table: rejected
        _canal(table=""),                             # empty table name: valid
    ]
    msgs = with_position(make_messages(spark, [(0, i, i, p) for i, p in enumerate(payloads)]))
    decoded = canal.decode(msgs)
    reasons = {r["msg_offset"]: r["reason"] for r in decoded.collect()}
    assert reasons[8] == "no_table" and reasons[9] is None
    kept = sorted(r["msg_offset"] for r in canal.dml_filter(decoded).collect())
    assert kept == [0, 1, 2, 6, 7, 9]
    rows = sorted((r["msg_offset"], r["pos"], r["op"], r["row"]["id"]) for r in canal.explode_rows(decoded).collect())
    assert rows == [(0, 0, "insert", "1"), (0, 1, "insert", "2"), (1, 0, "upsert", "1"), (2, 0, "delete", "1"),
                    (6, 0, "insert", "1"), (9, 0, "insert", "1")]
    first = [r for r in canal.explode_rows(decoded).collect() if (r["msg_offset"], r["pos"]) == (0, 0)][0]
    assert first["row"] == {"id": "1", "v": None}


def test_canal_mistyped_fields_are_null(spark):
    doc = json.loads(_canal())
    doc.update({"es": "12", "isDdl": "false", "ts": 1.5})
    msgs = with_position(make_messages(spark, [(0, 0, 0, json.dumps(doc))]))
    r = canal.decode(msgs).collect()[0]
    assert r["es"] is None and r["isDdl"] is None and r["ts"] is None and r["id"] == 2


def test_routing_is_exact(spark):
    rows = [("debezium", 0, 0, None, 0, "retail", "member", "insert", {"member_id": "1"}),
            ("debezium", 0, 1, None, 0, "crm", "member", "insert", {"member_id": "1"}),
            ("debezium", 0, 2, None, 0, "retail", "Member", "insert", {"member_id": "1"}),
            ("canal", 0, 3, None, 0, "retail", "member", "insert", {"member_id": "1"})]
    frame = spark.createDataFrame(rows, "feed string, msg_partition int, msg_offset bigint, msg_ts timestamp, "
                                        "pos int, database_name string, table_name string, op string, "
                                        "row map<string,string>")
    specs = spark.createDataFrame(
        [(1, "debezium", "retail", "member", "member_id", "m", "c", "year_month"),
         (2, "debezium", "crm", "member", "member_id", "m", "c", "year_month")],
        "spec_id bigint, feed string, database_name string, table_name string, record_key string, "
        "precombine_key string, partition_time_column string, partition_field string")
    got = sorted((r["msg_offset"], r["spec_id"]) for r in changes.route(frame, specs).collect())
    assert got == [(0, 1), (1, 2)]


def test_row_image_json_keeps_nulls(spark):
    df = spark.createDataFrame([({"a": "1", "b": None},)], "row map<string,string>")
    text = df.select(changes.row_image_json(F.col("row"))).first()[0]
    assert json.loads(text) == {"a": "1", "b": None}


def test_composite_record_key(spark):
    rows = [("debezium", 0, 0, None, 0, "db", "t", "insert", {"a": "1", "b": "x"}),
            ("debezium", 0, 1, None, 0, "db", "t", "insert", {"a": "1", "b": None}),
            ("debezium", 0, 2, None, 0, "db", "u", "insert", {"a": ""})]
    frame = spark.createDataFrame(rows, "feed string, msg_partition int, msg_offset bigint, msg_ts timestamp, "
                                        "pos int, database_name string, table_name string, op string, "
                                        "row map<string,string>")
    specs = spark.createDataFrame(
        [(1, "debezium", "db", "t", "a, b", "m", "c", "year_month"), (2, "debezium", "db", "u", "a", "m", "c", "ym")],
        "spec_id bigint, feed string, database_name string, table_name string, record_key string, "
        "precombine_key string, partition_time_column string, partition_field string")
    got = {r["msg_offset"]: (r["record_key"], r["key_reason"])
           for r in changes.record_key(changes.route(frame, specs)).collect()}
    assert got == {0: ('["1","x"]', None), 1: ('["1",null]', "no_key"), 2: ("", "no_key")}


def test_each_payload_is_parsed_once(spark):
    """The parser appears once in the physical plan, however many fields are read."""
    msgs = with_position(make_messages(spark, [(0, 0, 0, _deb())]))
    for decoded in (debezium.decode(msgs), canal.decode(msgs)):
        plan = decoded.where(F.col("reason").isNull())._jdf.queryExecution().executedPlan().toString()
        assert plan.count("parseJson") == 1


def test_stray_quote_after_long_number_is_malformed(spark):
    # a made-up message with a quote too many
    text = '{"op": "c", "after": null, "source": {"db": "d", "table": "t"}, "n": 1e5"}'
    assert decode_debezium(spark, [text])[0]["reason"] == "unparsable"


def test_single_record_key_needs_no_list(spark):
    """The list of key columns is made for composite keys only, and once for each use."""
    frame = spark.createDataFrame([("a", {"a": "1"}), (" a ", {"a": ""}), ("a", {"b": "1"}), ("b,a", {"a": "1", "b": "2"})],
                                  "spec_record_key string, row map<string,string>")
    keyed = changes.record_key(frame)
    assert [tuple(r)[2:] for r in keyed.collect()] == [("1", None), ("", "no_key"), (None, "no_key"), ('["2","1"]', None)]
    plan = keyed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 2


def test_exactly_one_object_is_accepted(spark):
    texts = ['{"a":1}', ' {"a":1}\n', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1} text}', "[1]", "null", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(json_object(F.col("t")).isNotNull())
    assert [r[0] for r in rows.collect()] == [True, True] + [False] * 7


def test_numbers_stay_as_sent_and_repeated_keys_count_once(spark):
    # made-up images with numbers of every kind, and look-alikes inside strings
    numbers = ["1e5", "-2.50E-3", "1" * 45, "0." + "1" * 45, "12345678901234567890.123", "7", "-0.5"]
    fields = ", ".join(f'"n{i}": {n}' for i, n in enumerate(numbers))
    after = f'{{"id": "x", "id": "1", {fields}, "s": "a: 1e5, \\" 2e7 \\\\", "o": [1, 2]}}'
    texts = [f'{{"op": "z", "op": "c", "after": {after}, "source": {{"db": "d", "table": "t"}}}}',
             '{"op": "c", "after": {"n": 01e5}, "source": {"db": "d", "table": "t"}}']
    decoded = debezium.decode(with_position(make_messages(spark, [(0, i, i, t) for i, t in enumerate(texts)])))
    good, bad = sorted(decoded.collect(), key=lambda r: r["msg_offset"])
    assert bad["reason"] == "unparsable" and good["reason"] is None and good["op"] == "c"
    assert good["after"] == {"id": "1", **{f"n{i}": n for i, n in enumerate(numbers)}, "s": 'a: 1e5, " 2e7 \\', "o": "[1,2]"}
