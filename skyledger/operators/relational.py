"""Keyed reductions and join helpers.

Top-1-per-key is written as an aggregate of ``max(struct(order..., payload...))`` rather than a
``row_number`` window: the aggregate combines map-side, so a key that holds a large share of all rows is
reduced inside each input task instead of being sorted in one task. ``deduplicate`` keeps the window
form for arbitrary orderings with NULL placement, where Spark's ``WindowGroupLimit`` still trims rows
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple (compared left to right, NULL
    lowest), carrying ``payload`` columns. Rows with a NULL key are kept as their own group."""
    payload = [c for c in (payload if payload is not None else df.columns) if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + list(payload)])
    return df.groupBy(*keys).agg(F.max(packed).alias("_top")).select(
        *keys, *[F.col("_top").getField(c).alias(c) for c in list(order) + list(payload)]
    )


def deduplicate(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row of each ``partition_by`` group under ``order_by``; only the input columns are
    returned and rows holding NULLs are kept."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def require_fields(df: DataFrame, all_of: Sequence[str], any_of: Sequence[str] = ()) -> DataFrame:
    """Rows where every column of ``all_of`` is non-NULL and, when ``any_of`` is given, at least one of
    its columns is. Empty strings count as present."""
    cond = F.lit(True)
    for c in all_of:
        cond = cond & F.col(c).isNotNull()
    if any_of:
        alternatives = F.lit(False)
        for c in any_of:
            alternatives = alternatives | F.col(c).isNotNull()
        cond = cond & alternatives
    return df.where(cond)
