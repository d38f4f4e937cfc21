"""The materialised warehouse: silver and gold tables written under one root folder.

Load rules per table:

* silver payments, rates, check-ins and updates: appended from the raw files by an ``availableNow`` stream
  with a checkpoint, so each landed file is loaded exactly once however often the refresh runs, and files
  that arrive late for an older batch load too. Payments whose payload is not valid JSON go to
  ``quarantine/silver_payments``.
* silver bookings, schedule and flights: rebuilt in full, because they embed aggregates of other
  tables (booked seats, paid currency) or remove duplicates, which an append would leave stale.
* gold payments, rates and updates: full snapshots of their silver table, overwritten.
* gold flights: merged on ``flight_id``, partitioned by departure month; gold bookings: rows later than
  the table's latest booking time merged on ``booking_id``, partitioned by booking month. A merge
  rewrites only the months it touches. Check-ins whose id is not an integer go to
  ``quarantine/silver_check_in``.

Every input of a table is loaded before it, and a second refresh on the same input changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators import loads
from skyledger.plans import gold, silver
from skyledger.sources.feeds import RawFeeds, Source

SILVER_TABLES = [
    "silver_payments", "silver_coin_change", "silver_check_in", "silver_updates", "silver_flight_schedule",
    "silver_flight_booking", "silver_flights",
]
GOLD_TABLES = ["gold_payments", "gold_coin_change", "gold_updates", "gold_flights", "gold_booking"]
ALL_TABLES = SILVER_TABLES + GOLD_TABLES
MERGED_TABLES = {"gold_flights", "gold_booking"}
# Partition column of each merged table and the month it is derived from (rows without one share a
# partition named ``unknown``).
MERGE_PARTITIONS = {"gold_flights": ("departure_month", "departure_date"), "gold_booking": ("booking_month", "booking_date")}
MERGE_KEYS = {"gold_flights": ["flight_id"], "gold_booking": ["booking_id"]}

# Row-wise silver tables loaded from landed files by a checkpointed stream: raw feed and transform.
STREAMED_SILVER = {
    "silver_coin_change": ("raw_coin_change", silver.silver_coin_change),
    "silver_check_in": ("raw_check_in", silver.silver_check_in),
    "silver_updates": ("raw_updates", silver.silver_updates),
}
SNAPSHOTS = {"gold_payments": "silver_payments", "gold_coin_change": "silver_coin_change", "gold_updates": "silver_updates"}


class Warehouse:
    def __init__(self, spark: SparkSession, raw_dir: str, root: str, sources: Mapping[str, Source] | None = None):
        """``sources`` says where and how to read the feeds that are no Parquet tables in ``raw_dir``."""
        self.spark = spark
        self.raw = RawFeeds(spark, raw_dir, sources)
        self.root = root.rstrip("/")

    # ------------------------------------------------------------------------------------------ layout
    def path(self, name: str) -> str:
        layer = name.split("_", 1)[0]
        return f"{self.root}/{layer}/{name}"

    def quarantine_path(self, name: str) -> str:
        return f"{self.root}/quarantine/{name}"

    def checkpoint_path(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    def read(self, name: str) -> DataFrame:
        """Current contents of a warehouse table."""
        df = self.spark.read.parquet(self.path(name))
        if name in MERGED_TABLES:
            return df.select(*(gold.GOLD_FLIGHTS_COLUMNS if name == "gold_flights" else gold.GOLD_BOOKING_COLUMNS))
        if name == "silver_payments":
            return df.select(*silver.SILVER_PAYMENTS_COLUMNS)
        return df

    def read_quarantine(self, name: str) -> DataFrame:
        """Rows held back from a load; empty (with the quarantine's columns) when none were."""
        df = loads.read_if_exists(self.spark, self.quarantine_path(name))
        if df is not None:
            return df
        if name == "silver_payments":
            shape = silver.payments_quarantine(self.raw.payments, carry=("batch",))
        else:
            shape = gold.check_in_quarantine(self.read("silver_check_in"))
        return self.spark.createDataFrame([], shape.schema)

    # ---------------------------------------------------------------------------------------- loads
    def load_silver_payments(self) -> None:
        """Append the payments of raw files not loaded before; malformed payloads are quarantined."""
        for query in self._start_payments():
            query.awaitTermination()

    def _start_payments(self) -> list[StreamingQuery]:
        source = self.raw.stream("raw_payments")
        outputs = (
            (silver.silver_payments, self.path("silver_payments"), "silver_payments"),
            (silver.payments_quarantine, self.quarantine_path("silver_payments"), "silver_payments_quarantine"),
        )
        return [
            transform(source, carry=("batch",)).writeStream.format("parquet").partitionBy("batch")
            .option("checkpointLocation", self.checkpoint_path(name)).trigger(availableNow=True).start(path)
            for transform, path, name in outputs
        ]

    def append_payment_batches(self, raw: DataFrame) -> None:
        """Append the payments of whole batches that the table does not hold yet. For feeds delivered as complete
        batches; rows that come later for a loaded batch are left out."""
        fresh = loads.unloaded_batches(self.spark, raw, self.path("silver_payments"))
        # Both outputs start from the same parsed rows; keep them (memory, spilling to disk) for the two
        # writes so every payload is parsed once.
        parsed = silver.payment_candidates(fresh).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            loads.write_batches(silver.payments_quarantine(parsed, carry=("batch",)), self.quarantine_path("silver_payments"))
            loads.write_batches(silver.silver_payments(parsed, carry=("batch",)), self.path("silver_payments"))
        finally:
            parsed.unpersist()

    def load_streamed_silver(self, name: str) -> None:
        """Append rows of raw files not loaded before, through an ``availableNow`` checkpointed stream."""
        self._start_streamed(name).awaitTermination()

    def _start_streamed(self, name: str) -> StreamingQuery:
        feed, transform = STREAMED_SILVER[name]
        source = self.raw.stream(feed)
        return (
            transform(source)
            .writeStream.format("parquet")
            .option("checkpointLocation", self.checkpoint_path(name))
            .trigger(availableNow=True)
            .start(self.path(name))
        )

    def load_silver_schedule(self) -> None:
        loads.load_replace(silver.silver_flight_schedule(self.raw.schedule), self.path("silver_flight_schedule"))

    def load_silver_bookings(self, payments: DataFrame | None = None) -> None:
        """Rebuild silver bookings; the paid currency comes from ``payments`` (default: the silver
        payments table)."""
        payments = self.read("silver_payments") if payments is None else payments
        df = silver.silver_flight_booking(self.raw.bookings, payments)
        loads.load_replace(df, self.path("silver_flight_booking"))

    def load_silver_flights(self) -> None:
        df = silver.silver_flights(self.raw.flights, self.read("silver_flight_booking"))
        loads.load_replace(df, self.path("silver_flights"))

    def load_snapshot(self, name: str) -> None:
        loads.load_replace(self.read(SNAPSHOTS[name]), self.path(name))

    def merge(self, name: str, rows: DataFrame, whole_table: bool = True) -> None:
        """Merge ``rows`` into the merged gold table ``name`` on its key, rewriting only months with changes.
        ``whole_table`` says that ``rows`` are the table's full contents, not an increment."""
        loads.merge_into_partitions(self.spark, rows, self.path(name), MERGE_KEYS[name], *self._months(name), whole_table)

    def _months(self, name: str) -> tuple[str, Column]:
        part_col, month_of = MERGE_PARTITIONS[name]
        return part_col, F.coalesce(F.date_format(month_of, "yyyy-MM"), F.lit("unknown"))

    def existing(self, name: str) -> DataFrame | None:
        """The table, or None before its first load; a merge that was stopped is finished first."""
        if name in MERGED_TABLES:
            found = loads.read_merged(self.spark, self.path(name), MERGE_PARTITIONS[name][0])
        else:
            found = loads.read_if_exists(self.spark, self.path(name))
        return None if found is None else self.read(name)

    def load_gold_flights(self) -> None:
        df = gold.gold_flights(self.read("silver_flight_schedule"), self.read("silver_flights"), self.read("gold_updates"))
        self.merge("gold_flights", df)

    def load_gold_booking(self, incremental: bool = True) -> None:
        """Merge gold bookings on ``booking_id``; with ``incremental`` only bookings later than the
        table's latest booking time are considered (all of them on the first load)."""
        check_ins = self.read("silver_check_in")
        loads.load_replace(gold.check_in_quarantine(check_ins), self.quarantine_path("silver_check_in"))
        df = gold.gold_booking(
            self.read("silver_flight_booking"),
            check_ins,
            self.read("silver_coin_change"),
            self.read("silver_payments"),
            self.read("gold_flights"),
        )
        self.merge_gold_booking(df, incremental)

    def bookings_with_flight(self) -> DataFrame:
        """The gold bookings, computed from the tables as they are, with figures of the gold flight each was joined to."""
        tables = ("silver_flight_booking", "silver_check_in", "silver_coin_change", "silver_payments", "gold_flights")
        return gold.gold_booking(*map(self.read, tables), flight_columns=("total_seats", "fuel_consumption", "update_time"))

    def merge_gold_booking(self, rows: DataFrame, incremental: bool = True) -> None:
        """Merge gold booking rows; with ``incremental`` only rows strictly later than the table's latest
        booking time (every row when the table is empty or missing)."""
        if incremental:
            rows = loads.filter_high_water(rows, self.existing("gold_booking"), "booking_date")
        self.merge("gold_booking", rows, whole_table=not incremental)

    def repair_gold_booking(self, full: DataFrame) -> DataFrame:
        """Bring the gold bookings table up to ``full``, all gold bookings computed anew, and report the bookings that differed.

        Incremental loads miss bookings that arrive late, and leave earlier ones as they were. One row per booking number:
        ``reason`` (``missing`` or ``outdated``), its rows and its revenue before and after. Bookings without a number are one.
        """
        old, new = loads.repair_table(self.spark, full, self.path("gold_booking"), *MERGE_KEYS["gold_booking"], *self._months("gold_booking"))
        sides = old.withColumn("_old", F.lit(True)).unionByName(new.withColumn("_old", F.lit(False)))
        rows = lambda is_old: F.count(F.when(F.col("_old") == is_old, 1))
        revenue = lambda is_old: F.sum(F.when(F.col("_old") == is_old, F.col("flight_price_ils"))).cast("decimal(28,2)")
        return sides.groupBy("booking_id").agg(
            F.when(rows(True) == 0, "missing").otherwise("outdated").alias("reason"), rows(True).alias("old_rows"),
            rows(False).alias("new_rows"), revenue(True).alias("old_revenue"), revenue(False).alias("new_revenue"),
        )

    def refresh(self) -> DataFrame:
        """Run every load in dependency order and return (table_name, rows) for all twelve tables."""
        # These depend on nothing but their feeds, so they share the cluster.
        streams = [*self._start_payments(), *map(self._start_streamed, STREAMED_SILVER)]
        self.load_silver_schedule()
        for query in streams:
            query.awaitTermination()
        self.load_silver_bookings()
        for name in SNAPSHOTS:
            self.load_snapshot(name)
        self.load_silver_flights()
        self.load_gold_flights()
        self.load_gold_booking()
        return self.table_counts()

    def table_counts(self) -> DataFrame:
        counts = [
            self.read(n).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
            for n in ALL_TABLES
        ]
        return reduce(DataFrame.unionByName, counts)
