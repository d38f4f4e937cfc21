"""Erasing customers on request, from the raw feeds and from the warehouse built on them.

The feeds are folders partitioned by ``batch``; only batches that hold a customer's rows are rewritten. The warehouse is then
built anew under another root: its streamed tables remember which raw files they loaded, so they can't go on after files
were rewritten. The former root, and copies under ``spark.checkpoint.dir``, hold the erased rows until their owner deletes them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.context import checkpoint_root
from skyledger.functions import cleaning as C
from skyledger.operators import loads
from skyledger.plans.warehouse import Warehouse
from skyledger.sources.feeds import RawFeeds

BOOKING_FEEDS = ["raw_flight_booking", "raw_booking_resends"]
ERASED_FEEDS = [*BOOKING_FEEDS, "raw_payments", "raw_check_in"]


def id_number(column: str) -> Column:
    """The digits of an id such as ``U45`` as a number; NULL if there are none."""
    return F.regexp_replace(column, "[^0-9]", "").try_cast("bigint")


def erase_from_feeds(raw: RawFeeds, customers: DataFrame) -> None:
    """Delete the rows of ``customers`` (one column, ``customer``, of their numbers) from the four feeds that hold any.

    Payments and check-ins go if their booking number belongs to an erased booking row and to no remaining one. They go
    first, while the bookings still say whose they are, so a stopped run is completed by repeating it.
    """
    spark = raw.spark
    customers = customers.select("customer").dropna().distinct()
    rows = reduce(DataFrame.union, (raw.table(feed).select("user_id", id_number("booking_id").alias("number")) for feed in BOOKING_FEEDS))
    users = rows.select("user_id").distinct().join(customers, id_number("user_id") == F.col("customer"), "left_semi")
    checkpoint_root(spark)
    users = users.checkpoint()
    marked = rows.join(users.withColumn("_erased", F.lit(True)), "user_id", "left")
    numbers = marked.where("number IS NOT NULL").groupBy("number").agg(
        F.bool_and(F.coalesce("_erased", F.lit(False))).alias("_erased")
    ).where("_erased").select("number").checkpoint()

    payments = C.integer_text(F.substring_index("payment_id", "-", -1))
    for feed, key, number in (("raw_payments", "payment_id", payments), ("raw_check_in", "id", C.integer_text(C.trim_ws("id")))):
        owned = raw.table(feed).select(key, number.alias("number")).join(numbers, "number", "left_semi")
        loads.delete_keys(spark, raw.path(feed), owned.select(key), "batch")
    for feed in BOOKING_FEEDS:
        loads.delete_keys(spark, raw.path(feed), users, "batch")


def erase_customers(warehouse: Warehouse, customers: DataFrame, new_root: str) -> DataFrame:
    """Erase ``customers`` from the feeds of ``warehouse``, build it anew under ``new_root``, and report the rows of each table
    before and after."""

    def counts(of: Warehouse, name: str) -> DataFrame:
        feeds = (of.raw.table(feed).select(F.lit(feed).alias("table_name")).groupBy("table_name").agg(F.count(F.lit(1)).alias(name)) for feed in ERASED_FEEDS)
        return reduce(DataFrame.unionByName, feeds, of.table_counts().withColumnRenamed("rows", name)).checkpoint()

    checkpoint_root(warehouse.spark)
    before = counts(warehouse, "rows_before")
    erase_from_feeds(warehouse.raw, customers)
    rebuilt = Warehouse(warehouse.spark, warehouse.raw.folder, new_root, warehouse.raw.sources)
    rebuilt.refresh()
    after = counts(rebuilt, "rows_after")
    return before.join(after, "table_name", "left").select("table_name", "rows_before", F.coalesce("rows_after", F.lit(0)).alias("rows_after"))
