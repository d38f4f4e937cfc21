"""Near-duplicate embeddings by hashing to the E8 lattice.

Each table projects the vectors at random to eight dimensions and rounds them to the nearest point of the E8 lattice, whose
cells are nearly round. A vector is looked up in its own cell and in those neighbouring cells that it lies closest to, in
several tables. Vectors that meet are compared by 128 random signs, and the likely pairs by the exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import words
from skyledger.llm.batches import ranges, whole_groups, with_arrow_columns
from skyledger.llm.groups import connected_components, saved

TABLES = 7
PROBES = 10
"""Neighbouring cells looked up in each table."""
CELL = 0.45
"""Distance of projected unit vectors that is one unit of the lattice. With these settings, of pairs with a cosine of
0.93 at least 99 in 100 meet, and of unrelated pairs 2 in 100."""
BLOCK_VECTORS = 5_000
"""Vectors living in a cell that a task compares with as many that look there at once."""
GROUP = ["_cell", "_living_block", "_looking_block"]
"""What rows have in common that a task compares with each other."""
_PAIRS_AT_ONCE = 1 << 20

NEIGHBOURS = np.array(
    [v for v in product((-1, 0, 1), repeat=8) if sum(map(abs, v)) == 2]
    + [v for v in product((-0.5, 0.5), repeat=8) if sum(x < 0 for x in v) % 2 == 0]
)
"""The 240 shortest vectors of the lattice."""


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest points with whole coordinates and an even sum: if rounding gives an odd sum, the coordinate
    that was furthest off goes the other way."""
    rounded = np.rint(x)
    off = x - rounded
    odd = np.flatnonzero(rounded.sum(1) % 2)
    worst = np.abs(off[odd]).argmax(1)
    rounded[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return rounded


def nearest_points(x: np.ndarray) -> np.ndarray:
    """The nearest E8 points: even points, or the same moved by a half in every dimension, whichever is closer."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1)
    return np.where(closer[:, None], whole, half)


@cache
def _projections(size: int) -> tuple[np.ndarray, np.ndarray]:
    """For vectors of ``size`` numbers: the tables' projections, and the directions of the signs."""
    random = np.random.default_rng(size)
    tables = [np.linalg.qr(random.normal(size=(size, min(size, 8))))[0] for _ in range(TABLES)]
    tables = np.stack([np.pad(x, ((0, 0), (0, 8 - x.shape[1]))) for x in tables]) * np.sqrt(max(size / 8, 1))
    return tables / CELL, random.normal(size=(size, 128))


def _cell_ids(points: np.ndarray) -> np.ndarray:
    """One number for each lattice point."""
    doubled = (2 * points).astype(np.int64).astype(np.uint64)
    ids = np.zeros(points.shape[:-1], np.uint64)
    for dimension in range(8):
        ids = words.mix(ids * np.uint64(3) + doubled[..., dimension])
    return ids.view(np.int64)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1)


def _look_up(vectors: pa.Array) -> dict[str, pa.Array]:
    """Cells of each vector, its own cells first, and its signs."""
    sizes = np.diff(np.asarray(vectors.offsets))
    cells = np.zeros((len(vectors), TABLES * (1 + PROBES)), np.int64)
    signs = np.zeros((len(vectors), 2), np.int64)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        x = _matrix(vectors.take(pa.array(rows)))
        x = x / np.abs(x).max(1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        tables, directions = _projections(int(size))
        for table, projection in enumerate(tables):
            projected = x @ projection
            own = nearest_points(projected)
            closest = np.argsort(-(projected - own) @ NEIGHBOURS.T, axis=1, kind="stable")[:, :PROBES]
            cells[rows, table] = _cell_ids(own) + table
            first = TABLES + table * PROBES
            cells[rows, first : first + PROBES] = _cell_ids(own[:, None] + NEIGHBOURS[closest]) + table
        signs[rows] = np.packbits(x @ directions > 0, axis=1).view(np.int64)
    bounds = pa.array(np.arange(len(cells) + 1) * cells.shape[1], pa.int32())
    return {
        "_cells": pa.ListArray.from_arrays(bounds, pa.array(cells.ravel())),
        "_signs": pa.array(signs[:, 0].copy()), "_more_signs": pa.array(signs[:, 1].copy()),
    }


def _meet(table: pa.Table, most_signs: int) -> Iterator[pa.RecordBatch]:
    """Likely pairs of the vectors that live in a cell with all that look there. A cell's own vectors come first."""
    ids, kind, *keys = (table[name].to_numpy() for name in ("_id", "_kind", *GROUP))
    signs = np.stack([table[name].to_numpy().view(np.uint64) for name in ("_signs", "_more_signs")], 1)
    new = np.append(True, np.any([x[1:] != x[:-1] for x in keys], axis=0))
    start = np.flatnonzero(new)[np.cumsum(new) - 1]
    living = np.append(0, np.cumsum(kind == 0))
    end = np.append(np.flatnonzero(new), len(ids))[np.cumsum(new)]
    guests = np.flatnonzero(kind > 0)
    lo, hi = start[guests], start[guests] + living[end[guests]] - living[start[guests]]
    before = np.cumsum(hi - lo)
    cuts = np.searchsorted(before, np.arange(_PAIRS_AT_ONCE, before[-1] if len(before) else 0, _PAIRS_AT_ONCE))
    for part in np.split(np.arange(len(guests)), cuts):
        other, guest = ranges(lo[part], hi[part])
        guest = guests[part][guest]
        # Neighbours of one cell look each other up; one of both directions is enough.
        keep = np.where(kind[guest] == 1, ids[guest] > ids[other], ids[guest] != ids[other])
        other, guest = other[keep], guest[keep]
        keep = np.bitwise_count(signs[other] ^ signs[guest]).sum(1) <= most_signs
        a, b = ids[other[keep]], ids[guest[keep]]
        pairs = np.unique(np.stack([np.maximum(a, b), np.minimum(a, b)], 1), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], names=["a", "b"])


def near_duplicate_vectors(
    rows: DataFrame, least_cosine: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``id_col``, ``n_links``, ``component_id`` and ``kept`` of every vector.

    Vectors with the same label are linked where their cosine, in double precision, is ``least_cosine`` or more. ``n_links``
    counts the other vectors linked directly, ``component_id`` is the smallest id that links lead to, and ``kept`` marks that
    vector. A vector that is NULL, empty, all zeros, or has a NULL or infinite number or none, or whose label is NULL, is
    linked with nothing and kept; so is a row without an id. Equal vectors go on as one and count as many. Vectors of different length are never linked.
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = (
        F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.exists(vector, lambda x: x != 0)
        & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    )
    content = F.when(usable, F.concat_ws(" ", F.xxhash64(label_col, vector), F.xxhash64(vector, label_col)))
    placed = rows.select(F.col(id_col).alias("_id"), content.alias("_content"))
    classes = saved(
        placed.where("_content is not null").groupBy("_content").agg(F.min("_id").alias("rep"), F.count(F.lit(1)).alias("_size")),
        "vector-classes",
    )
    vectors = saved(
        rows.where(usable).select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label"), vector.alias("_vector"), content.alias("_content"))
        .join(classes, "_content").where("_id = rep").dropDuplicates(["_content"]).select("_id", "_label", "_vector"),
        "vectors",
    )

    looked_up = with_arrow_columns(
        vectors, "_cells array<bigint>, _signs bigint, _more_signs bigint", lambda: lambda batch: _look_up(batch.column("_vector"))
    ).select("_id", "_label", F.size("_vector").alias("_length"), "_signs", "_more_signs", F.posexplode("_cells").alias("_place", "_cell"))
    guests = saved(looked_up.select(
        "_id", "_signs", "_more_signs", F.xxhash64("_label", "_length", "_cell").alias("_cell"),
        F.when(F.col("_place") < TABLES, 1).otherwise(2).alias("_kind"),
    ), "cells")
    n_blocks = lambda rows: F.ceil(F.count(rows) / BLOCK_VECTORS)
    crowded = guests.groupBy("_cell").agg(
        n_blocks(F.when(F.col("_kind") == 1, 1)).alias("_living"), n_blocks(F.lit(1)).alias("_looking")
    ).where("_living > 0")
    one_of = lambda blocks: F.pmod(F.xxhash64("_id"), blocks)
    each_of = lambda blocks: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(blocks) - 1))
    guests = guests.join(crowded, "_cell")
    living = guests.where("_kind = 1").withColumn("_kind", F.lit(0))
    living = living.withColumn("_living_block", one_of("_living")).withColumn("_looking_block", each_of("_looking"))
    guests = guests.withColumn("_looking_block", one_of("_looking")).withColumn("_living_block", each_of("_living"))
    apart = np.arccos(least_cosine) / np.pi
    most_signs = int(128 * apart + 5 * np.sqrt(128 * apart * (1 - apart))) + 1

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, GROUP):
            yield from _meet(table, most_signs)

    likely = (
        living.unionByName(guests).drop("_living", "_looking").repartition(*GROUP).sortWithinPartitions(*GROUP, "_kind")
        .mapInArrow(meet, "a bigint, b bigint").distinct()
    )
    pairs = likely.join(vectors, F.col("a") == F.col("_id")).select("a", "b", F.col("_vector").alias("_first"))
    pairs = pairs.join(vectors, F.col("b") == F.col("_id")).select("a", "b", "_first", F.col("_vector").alias("_second"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(np.asarray(batch.column("_first").offsets))
            similar = np.zeros(batch.num_rows, bool)
            for length in np.unique(lengths):
                at = np.flatnonzero(lengths == length)
                x, y = (_matrix(batch.column(name).take(pa.array(at))) for name in ("_first", "_second"))
                x, y = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (x, y))
                similar[at] = (x * y).sum(1) >= least_cosine
            yield batch.select(["a", "b"]).filter(pa.array(similar))

    links = saved(pairs.mapInArrow(check, "a bigint, b bigint"), "vector-links")
    sizes = classes.select("rep", "_size")
    linked = links.union(links.select("b", "a")).join(sizes, F.col("b") == F.col("rep")).groupBy("a").agg(F.sum("_size").alias("_others"))
    grouped = (
        classes.join(linked, F.col("rep") == F.col("a"), "left")
        .join(connected_components(links), F.col("rep") == F.col("node"), "left")
        .select("_content", F.coalesce("component_id", "rep").alias("_component"),
                (F.col("_size") - 1 + F.coalesce("_others", F.lit(0))).alias("_links"))
    )
    component = F.coalesce("_component", "_id")
    return placed.join(grouped, "_content", "left").select(
        F.col("_id").alias(id_col), F.coalesce("_links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("_id"), F.lit(True)).alias("kept"),
    )
