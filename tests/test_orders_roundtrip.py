"""A change feed encoded from the `orders` table, replicated three ways.

Batch 0 snapshots every order; batch 1 updates every third order (status
``U``, modified two days later); batch 2 sends a stale update of every sixth
order (status ``S``, modified only one day later); batch 3 deletes every
tenth order.  The messages are built here from the table, so the expected
tables follow from the batch sizes alone.
"""

import os

import pytest
from pyspark.sql import functions as F

from lakefeed.operators.merge import LAST_WRITE
from lakefeed.sinks.keyed_table import TableOptions
from lakefeed.streaming.jobs import CdcReplication

SPEC = dict(spec_id=1, feed="debezium", database_name="shop", table_name="orders", record_key="id",
            precombine_key="modify_time", partition_time_column="create_time", partition_field="year_month")
ISO = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def batches(spark, data_dir):
    orders = spark.read.parquet(f"{data_dir}/orders.parquet").select(
        F.col("o_orderkey").alias("id"), F.col("o_orderstatus").alias("status"),
        F.col("o_orderdate").cast("timestamp").alias("created"))
    plan = [  # (op, filter, status, days after creation)
        ("r", F.lit(True), F.col("status"), 0),
        ("u", F.col("id") % 3 == 0, F.lit("U"), 2),
        ("u", F.col("id") % 6 == 0, F.lit("S"), 1),
        ("d", F.col("id") % 10 == 0, F.lit("D"), 3),
    ]
    out = []
    for batch_id, (op, keep, status, days) in enumerate(plan):
        image = F.struct(
            F.col("id").cast("string").alias("id"), status.alias("status"),
            F.date_format("created", ISO).alias("create_time"),
            F.date_format(F.col("created") + F.expr(f"INTERVAL {days} DAYS"), ISO).alias("modify_time"))
        envelope = F.struct(
            (F.lit(None).cast("string") if op != "d" else image).alias("before"),
            (image if op != "d" else F.lit(None)).alias("after"),
            F.struct(F.lit("shop").alias("db"), F.lit("orders").alias("table")).alias("source"),
            F.lit(op).alias("op"))
        out.append(orders.where(keep).select(
            F.lit(None).cast("binary").alias("key"),
            F.to_json(envelope).cast("binary").alias("value"),
            F.lit("shop.cdc").alias("topic"),
            F.pmod(F.col("id"), F.lit(4)).cast("int").alias("partition"),
            (F.col("id") * 10 + batch_id).alias("offset"),
            (F.lit(batch_id) * 3600 + F.lit(1_790_000_000)).cast("timestamp").alias("timestamp"),
            F.lit(0).alias("timestampType")))
    return out


@pytest.mark.parametrize("name, options", [
    ("event_time", TableOptions(write_mode="upsert")),
    ("last_write", TableOptions(write_mode="upsert", conflict=LAST_WRITE)),
    ("append", TableOptions(write_mode="insert")),
])
def test_orders_feed(spark, small_dir, workdir, name, options):
    job = CdcReplication(spark, "debezium", [SPEC], os.path.join(workdir, "lake"), options)
    for batch_id, batch in enumerate(batches(spark, small_dir)):
        job.process(batch, batch_id)
    orders = spark.read.parquet(f"{small_dir}/orders.parquet")
    n = orders.count()
    n3 = orders.where(F.col("o_orderkey") % 3 == 0).count()
    n6 = orders.where(F.col("o_orderkey") % 6 == 0).count()
    want = {
        "event_time": (n, n3, 0),            # the stale update loses; deletes are not applied
        "last_write": (n, n3 - n6, n6),      # the later batch wins, stale or not
        "append": (n + n3 + n6, n3, n6),     # every version kept
    }[name]
    rows = job.read_tables()
    status = rows.select(F.col("row")["status"].alias("s"))
    got = (rows.count(), status.where("s = 'U'").count(), status.where("s = 'S'").count())
    assert got == want
    assert status.where("s = 'D'").count() == 0
