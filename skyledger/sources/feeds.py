"""Scans of the raw (bronze) feeds.

Landed feeds are read from a folder that holds one Parquet table per feed (``<folder>/<feed>.parquet``,
a file or a directory of files). The declared-schema scans below read the feeds in the formats their
sources send them: JSON lines, positional CSV with or without a header, and Parquet whose column names
may contain spaces. Batch-partitioned feeds expose their ``batch=<value>`` folders as a string column so
that a filter on it prunes whole folders at the scan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from skyledger.sources.files import stream_parquet

# Declared schemas of the raw feeds as they are landed (all text except the exchange rates).
RAW_SCHEMAS: dict[str, str] = {
    "raw_flight_booking": (
        "date string, booking_id string, user_id string, destination string, F_N string, D_D string, "
        "passenger_count string, price string, booking_date string, batch string"
    ),
    "raw_payments": "payment_id string, payment_date string, payment_data string, batch string",
    "raw_coin_change": "date_used string, ILS_to_USD double, ILS_to_EUR double",
    "raw_flight_schedule": (
        "flightnumber string, departuredate string, departuretime string, departure string, "
        "destination string, airline string"
    ),
    "raw_flights": (
        "date string, number string, departure string, total_seats string, fuel_consumption string, "
        "fuel_price_per_liter string, crew_members string"
    ),
    "raw_check_in": (
        "check_in_date string, check_in_time string, id string, flight_number string, "
        "departure_date string, ingestion_timestamp string"
    ),
    "raw_updates": (
        "flight_number string, departure_date string, status string, new_departure_date string, "
        "update_time string, ingestion_timestamp string"
    ),
}

# Field names the check-in and status sources use on the wire, mapped to the landed column names.
CHECK_IN_SOURCE_FIELDS: dict[str, str] = {
    "check in date": "check_in_date",
    "check in time": "check_in_time",
    "id": "id",
    "flight number": "flight_number",
    "DEPARTURE DATE": "departure_date",
}
UPDATE_SOURCE_FIELDS: dict[str, str] = {
    "flight number": "flight_number",
    "departure date": "departure_date",
    "status": "status",
    "new departure date": "new_departure_date",
    "update time": "update_time",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class Source:
    """Where a feed lies and how its files are read. ``shape`` turns their columns into the feed's."""

    path: str
    format: str
    schema: StructType | str
    shape: Callable[[DataFrame], DataFrame] = lambda df: df
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.shape(spark.read.format(self.format).schema(self.schema).options(**self.options).load(self.path))

    def stream(self, spark: SparkSession) -> DataFrame:
        return self.shape(spark.readStream.format(self.format).schema(self.schema).options(**self.options).load(self.path))


def source_files(folder: str) -> dict[str, Source]:
    """The feeds in the formats that their sources deliver, each in the folder ``<folder>/<feed>``.

    Payments and rates are JSON lines, bookings CSV, operating figures CSV with a header line, the schedule, check-ins
    and status updates Parquet, the last two under their wire names. Bookings and payments have one folder per batch.
    """
    csv = {"multiLine": "true", "escape": '"', "mode": "PERMISSIVE"}
    at = lambda feed: f"{folder.rstrip('/')}/{feed}"
    sources = {feed: Source(at(feed), "json", RAW_SCHEMAS[feed]) for feed in ("raw_payments", "raw_coin_change")}
    for feed, header in (("raw_flight_booking", "false"), ("raw_flights", "true")):
        options = csv | {"header": header, "enforceSchema": "true"}
        sources[feed] = Source(at(feed), "csv", RAW_SCHEMAS[feed], _blank_strings, options)
    sources["raw_flight_schedule"] = Source(at("raw_flight_schedule"), "parquet", RAW_SCHEMAS["raw_flight_schedule"])
    for feed, names in (("raw_check_in", CHECK_IN_SOURCE_FIELDS), ("raw_updates", UPDATE_SOURCE_FIELDS)):
        names = {**names, "ingestion_timestamp": "ingestion_timestamp"}
        schema = ", ".join(f"`{name}` string" for name in names)
        rename = lambda df, names=names: df.select(*(F.col(f"`{wire}`").alias(name) for wire, name in names.items()))
        sources[feed] = Source(at(feed), "parquet", schema, rename)
    return sources


class RawFeeds:
    """Lazy readers for the raw feeds: Parquet tables under one folder, but for those in ``sources``."""

    def __init__(self, spark: SparkSession, folder: str, sources: Mapping[str, Source] | None = None):
        self.spark = spark
        self.folder = folder
        self.sources = sources or {}

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def table(self, name: str) -> DataFrame:
        """The feed's rows so far."""
        source = self.sources.get(name)
        return source.read(self.spark) if source else self.spark.read.parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        """The feed's files as a stream."""
        source = self.sources.get(name)
        return source.stream(self.spark) if source else stream_parquet(self.spark, self.path(name))

    @property
    def bookings(self) -> DataFrame:
        return self.table("raw_flight_booking")

    @property
    def payments(self) -> DataFrame:
        return self.table("raw_payments")

    @property
    def rates(self) -> DataFrame:
        return self.table("raw_coin_change")

    @property
    def schedule(self) -> DataFrame:
        return self.table("raw_flight_schedule")

    @property
    def flights(self) -> DataFrame:
        return self.table("raw_flights")

    @property
    def check_ins(self) -> DataFrame:
        return self.table("raw_check_in")

    @property
    def updates(self) -> DataFrame:
        return self.table("raw_updates")

    @property
    def topic_messages(self) -> DataFrame:
        return self.table("topic_messages")


def scan_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """JSON lines with a declared schema. Field names are matched exactly; a nested object declared as
    a string arrives as its JSON text."""
    return spark.read.schema(schema).json(path)


def scan_parquet(
    spark: SparkSession, path: str, columns: Mapping[str, str] | None = None, schema: StructType | str | None = None
) -> DataFrame:
    """Parquet with declared columns. ``columns`` maps source names (spaces and mixed case allowed) to
    the names the pipelines use; extra source columns are ignored."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if columns:
        df = df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in columns.items()])
    return df


def _blank_strings(df: DataFrame) -> DataFrame:
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name != "batch"]
    return df.fillna("", subset=text_cols) if text_cols else df


def scan_csv(spark: SparkSession, path: str, schema: StructType | str, header: bool = False) -> DataFrame:
    """Positional all-text CSV. Empty fields are read as empty strings, as the source system does, so
    required-field filters keep the same rows. With ``header`` each file's first line is skipped."""
    df = spark.read.schema(schema).option("header", header).option("mode", "PERMISSIVE").csv(path)
    return _blank_strings(df)


def scan_csv_header(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Positional CSV whose files each start with a header line."""
    return scan_csv(spark, path, schema, header=True)


def scan_batches(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    fmt: str = "parquet",
    batches: Iterable[str] | None = None,
    **options: str,
) -> DataFrame:
    """A feed stored as ``batch=<value>`` folders. ``batch`` must be declared in ``schema`` as a string
    (otherwise ``01`` would be inferred as a number). Restricting ``batches`` prunes folders at the scan;
    folders added since the last read are picked up by listing again."""
    df = spark.read.format(fmt).schema(schema).options(**options).load(path)
    if batches is not None:
        df = df.where(F.col("batch").isin(list(batches)))
    return df
