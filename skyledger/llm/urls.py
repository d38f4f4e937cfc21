"""Allow and block rules for URLs by a sort-merge range join.

A host is reversed by its labels (``www.example.com`` becomes ``com.example.www.``), so all subdomains of a rule's host
follow it in sort order: each rule covers one interval of keys. URLs are cut into ranges of keys, and every range gets the
rules whose intervals reach into it. A sweep over the sorted rows of a range keeps a stack of the hosts that the current
URL lies under, each with its paths. Rows stream through, so memory holds the stack alone.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANGE_ROWS = 5_000
"""URLs in a range, about."""
SAMPLED_PER_RANGE = 10
MOST_RANGES = 20_000
"""With the sample per range, this bounds the keys that come to the driver. Beyond it, ranges hold more rows; they stream through all the same."""
_LAST = "\U0010ffff"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels from last to first, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by range and key, rules before URLs. Emits the URLs with the longest rule that fits."""
    stack: list[tuple[str, dict[str, str]]] = []
    current = None
    for batch in batches:
        columns = [batch.column(name).to_pylist() for name in ("_range", "_key", "path", "verdict")]
        picked, rules, verdicts = [], [], []
        for row, (range_, key, path, verdict) in enumerate(zip(*columns)):
            if range_ != current:
                stack, current = [], range_
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if verdict is not None:
                if not stack or stack[-1][0] != key:
                    stack.append((key, {}))
                stack[-1][1][path] = verdict
                continue
            rule = said = None
            for host, paths in reversed(stack):
                fits = [p for p in paths if path.startswith(p)] if len(paths) < 8 else [
                    path[:n] for n in {*map(len, paths)} if path[:n] in paths
                ]
                if fits:
                    longest = max(fits, key=len)
                    rule, said = ".".join(reversed(host[:-1].split("."))) + longest, paths[longest]
                    break
            picked.append(row)
            rules.append(rule)
            verdicts.append(said)
        rows = batch.take(pa.array(picked, pa.int64()))
        own = [name for name in batch.schema.names if name not in ("_range", "_key", "verdict")]
        yield pa.RecordBatch.from_arrays(
            [*(rows.column(name) for name in own), pa.array(rules, pa.string()), pa.array(verdicts, pa.string())],
            names=[*own, "rule", "verdict"],
        )


def judge_urls(
    pages: DataFrame, rules: DataFrame, otherwise: str = "allow", id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """``id_col``, ``host``, ``path``, ``rule`` and ``verdict`` of every URL.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains where the URL's path starts with the
    rule's. The rule of the longest host wins, then that of the longest path; of rules with the same host and path, the
    verdict last in order (so block over allow). Where none fits, ``rule`` is NULL and the verdict is ``otherwise``. A URL that is
    NULL or has no ``://`` has an empty host and path, which no rule fits. Rules with a NULL are ignored. Repeated rows are judged each.
    """
    urls = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    urls = urls.withColumn("_key", host_key(F.col("host")))
    spread = F.concat("_key", F.lit("\x00"), F.hex(F.xxhash64(id_col, "path")))

    n_rows = pages.count()
    n_ranges = min(max(1, n_rows // RANGE_ROWS), MOST_RANGES)
    share = min(1.0, n_ranges * SAMPLED_PER_RANGE / max(n_rows, 1))
    sample = sorted(row[0] for row in urls.where(
        F.xxhash64(F.lit("range"), id_col).bitwiseAND((1 << 40) - 1) < int(share * (1 << 40))
    ).select(spread).collect())
    edges = [sample[len(sample) * i // n_ranges] for i in range(1, n_ranges)] if sample else []

    @F.pandas_udf("int")
    def range_of(keys):
        return keys.map(lambda key: bisect_right(edges, key)).astype("int32")

    rules = rules.dropna(subset=["host", "path", "verdict"]).groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    rules = rules.withColumn("_key", host_key(F.lower("host")))
    last = range_of(F.concat("_key", F.lit(_LAST)))
    reached = F.explode(F.sequence(range_of(F.col("_key")), last))
    no_id = F.lit(None).cast(pages.schema[id_col].dataType)
    rows = urls.withColumns({"_range": range_of(spread), "verdict": F.lit(None).cast("string")}).unionByName(
        rules.select(no_id.alias(id_col), "host", "path", "_key", reached.alias("_range"), "verdict")
    )
    schema = f"`{id_col}` {pages.schema[id_col].dataType.simpleString()}, host string, path string, rule string, verdict string"
    return (
        rows.repartition("_range").sortWithinPartitions("_range", "_key", F.col("verdict").isNull())
        .mapInArrow(_sweep, schema).withColumn("verdict", F.coalesce("verdict", F.lit(otherwise)))
    )
