"""Mixing sources to target weights by systematic sampling.

Each document of a source is expected the same number of times, its source's target over its source's size. Going through
the source, these expected copies add up from one random offset on, and a document is emitted once for each whole
number that the sum passes. Documents go by size, upwards in one bucket and downwards in the next, so that neighbours are alike and the words taken
stay close to the target.

Everything is a DataFrame operation. Sources are cut into buckets by a hash of the document, so that no task holds a
whole source; the sum before each bucket comes from the buckets' counts.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.groups import saved

MOST_COPIES = 3.0
"""A source gives at most so many times its own size."""
OFFSETS = 16
"""Random offsets drawn. Each source uses the one that brings its words closest to the target, which matters to small sources."""
BUCKET_ROWS = 4_000
"""Documents in a bucket, about, counting all sources."""


def word_count(text: Column) -> Column:
    """Words divided by ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], most_copies: float = MOST_COPIES) -> DataFrame:
    """``target`` words for each row of ``sizes`` (``source``, ``source_size``).

    Sources in order of their name, NULL last, take the weights in turn. They share the size of all sources
    by weight, but none gets more than ``most_copies`` times its own size; the excess goes to the others by weight.
    The final level is the one at which the capped and the uncapped shares add up to the whole, so sources are sorted by
    the level at which each reaches its cap.
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    by_level = everything.orderBy("_level", F.col("source").asc_nulls_last())
    rank = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_level.rowsBetween(0, Window.unboundedFollowing)
    return (
        sizes.withColumn("_weight", F.get(F.array(*map(F.lit, map(float, weights))), rank.cast("int")))
        .withColumn("_cap", F.col("source_size") * F.lit(float(most_copies)))
        .withColumn("_level", F.col("_cap") / F.col("_weight"))
        .withColumn("_share", (F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
                    / F.sum("_weight").over(rest))
        .withColumn("_final", F.max(F.when(F.col("_share") <= F.col("_level"), F.col("_share"))).over(everything))
        .select("source", "source_size",
                F.least("_cap", F.coalesce(F.col("_final") * F.col("_weight"), F.col("_cap"))).alias("target"))
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[float], seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """``row`` (the document's own columns), ``size`` in words, ``source_size``, ``target`` and ``copies``, how often the mix
    takes the document.

    NULL is a source of its own. NULL and empty texts have size 0 and are taken as often as others of their source. A source whose
    texts are all empty has target 0 and is not taken. Repeated rows are sampled each on its own. Reruns over the same rows agree.
    """
    n_buckets = docs.agg(F.ceil(F.count(F.lit(1)) / BUCKET_ROWS)).first()[0] or 1
    sized = docs.select(
        F.struct(*docs.columns).alias("row"), F.col(source_col).alias("_source"), word_count(F.col(text_col)).alias("size"),
        F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(n_buckets)).alias("_bucket"), F.xxhash64(id_col, text_col).alias("_tie"),
    )
    buckets = sized.groupBy(F.col("_source").alias("source"), F.col("_bucket").alias("_of")).agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("size").alias("_size")
    )
    targets = source_targets(buckets.groupBy("source").agg(F.sum("_size").alias("source_size")), weights)
    so_far = Window.partitionBy("source").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select("source", "_of", F.coalesce(F.sum("_rows").over(so_far), F.lit(0)).alias("_before"))
    plan = saved(
        buckets.join(targets.withColumnRenamed("source", "_name"), F.col("source").eqNullSafe(F.col("_name")))
        .select("_name", "_of", "_before", "source_size", "target"),
        "mix-plan",
    )

    size_order = F.when(F.col("_bucket") % 2 == 0, F.col("size")).otherwise(-F.col("size"))
    in_bucket = Window.partitionBy("_source", "_bucket").orderBy(size_order, "_tie")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    place = F.col("_before") + F.col("_place")
    copies = lambda offset: F.floor(place * rate + offset) - F.floor((place - 1) * rate + offset)
    placed = sized.withColumn("_place", F.row_number().over(in_bucket)).join(
        plan, F.col("_source").eqNullSafe(F.col("_name")) & (F.col("_bucket") == F.col("_of"))
    )

    offsets = np.random.default_rng(seed).random(OFFSETS).tolist()
    missed = [F.abs(F.sum(copies(F.lit(x)) * F.col("size")) - F.first("target")) for x in offsets]
    best = F.array_min(F.array(*(F.struct(miss.alias("miss"), F.lit(x).alias("offset")) for miss, x in zip(missed, offsets))))
    chosen = saved(placed.groupBy(F.col("_name").alias("_chosen")).agg(best["offset"].alias("_offset")), "mix-offsets")
    return placed.join(chosen, F.col("_name").eqNullSafe(F.col("_chosen"))).select(
        "row", "size", "source_size", "target", copies(F.col("_offset")).alias("copies")
    )


def mixed_documents(docs: DataFrame, weights: Sequence[float], seed: int = 0, **columns: str) -> DataFrame:
    """The mix itself: each document, with its own columns, as many times as it is taken."""
    mixed = mix_sources(docs, weights, seed, **columns).where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("_copy")).select("row.*")
