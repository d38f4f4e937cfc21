"""Landing the check-in and status-update topics as Parquet.

The source is a stream of Kafka-shaped rows ``(topic, partition, offset, timestamp, value)``: Spark's
Kafka source in production, or a replay of a dumped topic log read as a file stream. Each message is
classified once; kept messages land as Parquet under one folder per tracked topic (``topic=<name>``),
files are capped at 2,000 rows, and refused messages land beside them with the reason. Both outputs
are Parquet file sinks with their own checkpoints, so a stopped job resumes where it left off and a
rerun over the same input adds nothing. A message delivered twice (same topic, partition and offset)
is landed once.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from skyledger.functions.json import FLAT_OBJECT, is_complete_json, json_string_field, parse_json, parse_wrapped, payload_of
from skyledger.sources.feeds import CHECK_IN_SOURCE_FIELDS, UPDATE_SOURCE_FIELDS, Source

# Topics the landing job keeps; anything else is refused as untracked.
CHECK_IN_TOPIC = "checkin-events"
UPDATES_TOPIC = "status-updates"
TRACKED_TOPICS = (CHECK_IN_TOPIC, UPDATES_TOPIC)
MAX_ROWS_PER_FILE = 2000
MESSAGE_KEY = ["topic", "partition", "offset"]
OFFSETS_PER_GROUP = 1_000_000


def read_topics(spark: SparkSession, bootstrap_servers: str, topics=TRACKED_TOPICS, options: Mapping[str, str] | None = None) -> DataFrame:
    """Subscribe to ``topics`` from the earliest offset with Spark's Kafka source (connection settings,
    security included, come from ``options``)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select("topic", "partition", "offset", "timestamp", "value")


def refusal_reason(topic: Column, value: Column, wrapped_parse: Column | None = None) -> Column:
    """Why a message is refused, checked in order; NULL when it is kept. A kept value is valid UTF-8
    text holding exactly one JSON object (strict quoting, nothing after the closing brace).
    ``wrapped_parse`` may pass an already computed ``parse_wrapped`` of the value text."""
    text = value.cast("string")
    w = parse_wrapped(text) if wrapped_parse is None else wrapped_parse
    return (
        F.when(~topic.isin(*TRACKED_TOPICS) | topic.isNull(), F.lit("untracked_topic"))
        .when(value.isNull(), F.lit("null_value"))
        .when(~F.is_valid_utf8(text), F.lit("invalid_utf8"))
        .when(text.rlike(FLAT_OBJECT), F.lit(None))
        .when(~is_complete_json(text, w), F.lit("malformed_json"))
        .when(~F.schema_of_variant(payload_of(w)).startswith("OBJECT"), F.lit("not_object"))
    )


def add_range(ranges: list[int], offsets: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Which ``offsets`` come for the first time, and the ranges with them. ``ranges`` lists first and last offset of each."""
    bounds = np.array(ranges, np.int64).reshape(-1, 2)
    at = np.searchsorted(bounds[:, 0], offsets, side="right") - 1
    known = (at >= 0) & (offsets <= np.append(bounds[:, 1], -1)[at])
    first = np.zeros(len(offsets), bool)
    first[np.unique(offsets, return_index=True)[1]] = True
    new = first & ~known
    starts = np.concatenate([bounds[:, 0], offsets[new]])
    order = np.argsort(starts)
    starts, ends = starts[order], np.concatenate([bounds[:, 1], offsets[new]])[order]
    gaps = np.flatnonzero(starts[1:] > ends[:-1] + 1)
    merged = np.stack([starts[np.append(0, gaps + 1)], ends[np.append(gaps, len(ends) - 1)]], 1) if len(starts) else bounds
    return new, merged.ravel().tolist()


def first_deliveries(messages: DataFrame) -> DataFrame:
    """Each (topic, partition, offset) once, however often and late it is delivered again.

    A stream remembers which ranges of offsets have come. Offsets are handed out one after another, so a stretch of
    ``OFFSETS_PER_GROUP`` soon is a single range, and its state no longer grows. Tasks share a busy partition by stretches.
    """
    if not messages.isStreaming:
        return messages.dropDuplicates(MESSAGE_KEY)

    def land(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        ranges = state.get[0] if state.exists else []
        for batch in batches:
            new, ranges = add_range(list(ranges), batch["offset"].to_numpy(np.int64))
            yield batch.loc[new, columns]
        state.update((ranges,))

    columns, stretch = messages.columns, F.floor(F.col("offset") / OFFSETS_PER_GROUP)
    return messages.withColumn("_stretch", stretch).groupBy("topic", "partition", "_stretch").applyInPandasWithState(
        land, messages.schema, "ranges array<bigint>", "append", GroupStateTimeout.NoTimeout
    )


def classify_messages(messages: DataFrame) -> DataFrame:
    """Messages once per (topic, partition, offset), with ``payload_json`` (the value as text) and
    ``reason`` (NULL for kept messages). Values are parsed, once at most, where they are read: repeated deliveries are found by
    few tasks, as many as there are stretches of offsets."""
    text = F.col("value").cast("string")
    return first_deliveries(
        messages.withColumn("_wrapped", F.when(~text.rlike(FLAT_OBJECT), parse_wrapped(text)))
        .withColumn("reason", refusal_reason(F.col("topic"), F.col("value"), F.col("_wrapped")))
        .drop("_wrapped")
    ).select(
        "topic",
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        "timestamp",
        text.alias("payload_json"),
        "reason",
    )


def utc_now_text() -> Column:
    """Current time in UTC as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` text, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd HH:mm:ss.SSSSSS")


def kept_messages(messages: DataFrame, now: Column | None = None) -> DataFrame:
    """Messages the landing job keeps, stamped with the landing time: ``now`` (text) when given, for
    reproducible runs, otherwise the current UTC time of the micro-batch."""
    stamp = utc_now_text() if now is None else now
    return (
        classify_messages(messages)
        .where(F.col("reason").isNull())
        .select("topic", "partition", "offset", "payload_json", stamp.alias("ingestion_timestamp"))
    )


def refused_messages(messages: DataFrame) -> DataFrame:
    return classify_messages(messages).where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "payload_json", "reason"
    )


def land_topics(
    messages: DataFrame,
    landed_dir: str,
    rejects_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    now: Column | None = None,
) -> list[StreamingQuery]:
    """Start the landing streams: kept messages partitioned by topic, refusals with their reason."""
    queries = []
    for df, path, name, part in (
        (kept_messages(messages, now), landed_dir, "landed", ["topic"]),
        (refused_messages(messages), rejects_dir, "refused", ["topic"]),
    ):
        writer = (
            df.writeStream.format("parquet")
            .partitionBy(*part)
            .option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
            .option("checkpointLocation", f"{checkpoint_dir}/{name}")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        queries.append(writer.start(path))
    return queries


def payload_fields(landed: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Typed view of landed payloads: each wire field read by its exact name into the landed column
    name; absent fields and non-string values are NULL. ``ingestion_timestamp`` comes from the landing
    stamp, not from the payload."""
    values = F.struct(*[json_string_field(F.col("_parsed"), wire).alias(name) for wire, name in fields.items()])
    stamp = [c for c in landed.columns if c == "ingestion_timestamp"]
    # As a row of its own: filters on plain columns would move before the parse and repeat it for each field.
    return landed.withColumn("_parsed", parse_json("payload_json")).select(F.inline(F.array(values)), *stamp)


def landed_feeds(landed_dir: str) -> dict[str, Source]:
    """The landed messages as the raw check-in and status feeds, for loading the warehouse from topics."""
    schema = "partition int, offset bigint, payload_json string, ingestion_timestamp string, topic string"
    topics = (("raw_check_in", CHECK_IN_TOPIC, CHECK_IN_SOURCE_FIELDS), ("raw_updates", UPDATES_TOPIC, UPDATE_SOURCE_FIELDS))
    return {
        feed: Source(landed_dir, "parquet", schema, lambda df, t=topic, f=fields: payload_fields(df.where(F.col("topic") == t), f))
        for feed, topic, fields in topics
    }
