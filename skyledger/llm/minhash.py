"""Near-duplicate texts by circulant MinHash.

A text is the set of its word shingles. Two permutations give its whole signature: the first shuffles the shingles, the
second ranks them, and each further coordinate is the smallest rank after shifting the second permutation by one. Texts that
agree on a band of coordinates are candidates, and the Jaccard similarity of their full sets decides.

Groups of near copies can be large, so candidates are not all paired up:

1. Texts with the same set are one class, and go on as one.
2. In each bucket, every text is compared with the one that shares most buckets with others. That links nearly all.
3. What a bucket still has in different groups is compared pair by pair on its signatures, in blocks of bounded size. Texts with
   a likely link meet again with their full sets, and one link between two groups is enough.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.llm import words
from skyledger.llm.batches import whole_groups, with_arrow_columns
from skyledger.llm.groups import connected_components, saved

BANDS = 36
BAND_ROWS = 7
"""Texts with a similarity of 0.85 share no band in one of a million cases, those of 0.8 in one of five thousand."""
BLOCK_TEXTS = 2_000
"""Texts of a bucket that a task compares with as many others at once."""
BLOCK_SHINGLES = 2_000_000
"""Shingles of these texts, so that few long ones fill a block as well."""
LIKELY = 0.13
"""Signatures may show a similarity so much too low for a link before its full sets are left unread (five standard deviations)."""


def _first(x: np.ndarray) -> np.ndarray:
    """Permutation of the 32-bit numbers that shuffles the shingles."""
    x = x * np.uint32(0x9E3779B1)
    x ^= x >> np.uint32(15)
    return x * np.uint32(0x2C1B3C6D)


def signatures(sets: words.Words, n: int) -> np.ndarray:
    """``n`` coordinates for each set; those of an empty set are the largest number."""
    filled = np.flatnonzero(np.diff(sets.bounds))
    out = np.full((len(sets.bounds) - 1, n), 0xFFFFFFFF, np.uint32)
    if not len(filled):
        return out
    starts = sets.bounds[:-1][filled]
    places = _first((sets.hashes >> np.uint64(words.SHINGLE_BITS - 32)).astype(np.uint32))
    rank, high = np.empty_like(places), np.empty_like(places)
    for shift in range(n):
        np.subtract(places, np.uint32(shift), out=rank)
        np.multiply(rank, np.uint32(0x85EBCA6B), out=rank)
        np.right_shift(rank, np.uint32(13), out=high)
        np.bitwise_xor(rank, high, out=rank)
        np.multiply(rank, np.uint32(0xC2B2AE35), out=rank)
        out[filled, shift] = np.minimum.reduceat(rank, starts)
    return out


def _describe(texts: pa.Array, width: int) -> dict[str, pa.Array]:
    counts, set_ids, bands, sketches = [], [], [], []
    for start, end in words.blocks(texts):
        sets = words.shingle_sets(words.split_words(texts.slice(start, end - start), words.SPACE), width)
        size = np.diff(sets.bounds)
        coordinates = signatures(sets, BANDS * BAND_ROWS)
        keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(size), BANDS))
        for row in range(BAND_ROWS):
            keys = words.mix(keys ^ coordinates[:, row::BAND_ROWS].astype(np.uint64))
        filled = np.flatnonzero(size)
        set_id = np.zeros((len(size), 2), np.uint64)
        for i in range(2 * bool(len(filled))):
            set_id[filled, i] = np.add.reduceat(words.mix(sets.hashes + np.uint64(i)), sets.bounds[:-1][filled])
        counts.append(size)
        set_ids += [x.tobytes() if n else None for x, n in zip(set_id, size)]
        bands.append(keys.view(np.int64))
        sketches += [x.tobytes() for x in coordinates.astype(np.uint8)]
    bands = np.concatenate(bands) if bands else np.zeros((0, BANDS), np.int64)
    return {
        "n_shingles": pa.array(np.concatenate(counts) if counts else np.zeros(0, np.int64)),
        "_set": pa.array(set_ids, pa.binary()),
        "_bands": pa.ListArray.from_arrays(pa.array(np.arange(len(bands) + 1) * BANDS, pa.int32()), pa.array(bands.ravel())),
        "_sketch": pa.array(sketches, pa.binary()),
    }


def _similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets have a Jaccard similarity of ``percent`` or more."""
    together = np.concatenate([x, y])
    together.sort(kind="stable")
    common = np.count_nonzero(together[1:] == together[:-1])
    return 100 * common >= percent * (len(together) - common)


def _is_similar(first: pa.Array, second: pa.Array, width: int, percent: int) -> np.ndarray:
    """Which pairs of texts have a Jaccard similarity of ``percent`` or more."""
    sides = []
    for texts in (first, second):
        coded = texts.dictionary_encode()
        distinct, parts, sizes = coded.dictionary, [], []
        for start, end in words.blocks(distinct):
            sets = words.shingle_sets(words.split_words(distinct.slice(start, end - start), words.SPACE), width)
            parts.append(sets.hashes)
            sizes.append(np.diff(sets.bounds))
        hashes = np.concatenate(parts)
        bounds = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
        sides.append((hashes, bounds, coded.indices.to_numpy()))
    out = np.zeros(len(first), bool)
    (a, a_bounds, a_of), (b, b_bounds, b_of) = sides
    for pair, (i, j) in enumerate(zip(a_of, b_of)):
        out[pair] = _similar(a[a_bounds[i] : a_bounds[i + 1]], b[b_bounds[j] : b_bounds[j + 1]], percent)
    return out


def _check(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Those ``pairs`` (``a``, ``b``) whose full sets are similar enough."""
    both = pairs.join(texts, F.col("a") == F.col("_id")).select("a", "b", F.col("_text").alias("_first"))
    both = both.join(texts, F.col("b") == F.col("_id")).select("a", "b", "_first", F.col("_text").alias("_second"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = _is_similar(batch.column("_first"), batch.column("_second"), width, percent)
            yield batch.select(["a", "b"]).filter(pa.array(similar))

    return both.mapInArrow(run, "a bigint, b bigint")


_MEETING = ["_key", "_low_block", "_high_block"]
"""What rows have in common that a task compares with each other."""


def _likely(table: pa.Table, least: float) -> Iterator[tuple[int, np.ndarray]]:
    """Each text of the first block with those of the second that are in other groups and whose signatures agree enough, best first.

    Two texts may meet in several buckets. Only that of their first common band reports them.
    """
    ids, groups, block = (table[name].to_numpy() for name in ("rep", "_group", "_block"))
    key, low, high = (table[name][0].as_py() for name in _MEETING)
    sketch = np.frombuffer(b"".join(table["_sketch"].to_pylist()), np.uint8).reshape(len(ids), -1)
    bands = table["_bands"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    right = np.flatnonzero(block == high)
    for i in np.flatnonzero(block == low):
        others = right[(groups[right] != groups[i]) & ((ids[right] > ids[i]) | (low != high))]
        agreeing = (sketch[others] == sketch[i]).mean(1)
        others = others[np.argsort(-agreeing, kind="stable")][: np.count_nonzero(agreeing >= least)]
        first = (bands[others] == bands[i]).argmax(1)
        others = others[bands[i, first] == key]
        if len(others):
            yield int(i), others


def _involved(table: pa.Table, least: float) -> pa.Table:
    """The rows of two blocks that are in any likely pair."""
    keep = np.zeros(len(table), bool)
    for i, others in _likely(table, least):
        keep[i] = keep[others] = True
    return table.filter(pa.array(keep))


def _joining_links(table: pa.Table, least: float, width: int, percent: int) -> pa.Table:
    """Links between texts of two blocks, confirmed on full sets. Groups that a link has joined need no other one."""
    ids, texts = table["rep"].to_numpy(), table["_text"].combine_chunks()
    leads_to = {group: group for group in table["_group"].to_pylist()}
    groups, sets, pairs = table["_group"].to_pylist(), [], []

    def joined(group: int) -> int:
        while leads_to[group] != group:
            leads_to[group] = group = leads_to[leads_to[group]]
        return group

    for start, end in words.blocks(texts):
        found = words.shingle_sets(words.split_words(texts.slice(start, end - start), words.SPACE), width)
        sets += np.split(found.hashes, found.bounds[1:-1])
    for i, others in _likely(table, least):
        for j in others.tolist():
            a, b = joined(groups[i]), joined(groups[j])
            if a != b and _similar(sets[i], sets[j], percent):
                leads_to[a] = b
                pairs.append((ids[i], ids[j]))
    found = np.array(pairs, np.int64).reshape(-1, 2)
    return pa.table({"a": found[:, 0].copy(), "b": found[:, 1].copy()})


def _by_meeting(rows: DataFrame, compare: Callable[[pa.Table], pa.Table], schema: StructType | str) -> DataFrame:
    """What ``compare`` returns for the rows of each pair of blocks that meet in a bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, _MEETING):
            columns = [table[name].to_numpy() for name in _MEETING]
            change = np.flatnonzero(np.any([x[1:] != x[:-1] for x in columns], axis=0)) + 1
            edges = [0, *change.tolist(), len(table)]
            for start, end in zip(edges[:-1], edges[1:]):
                yield from compare(table.slice(start, end - start)).to_batches()

    return rows.repartition(*_MEETING).sortWithinPartitions(*_MEETING).mapInArrow(run, schema)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Texts are linked where 100 times the common shingles are at least ``percent`` times all shingles of both. Shingles are
    ``shingle_words`` consecutive words, with A-Z lower-cased; a text of fewer words is one shingle. ``component_id`` is the
    smallest id that links lead to, and ``kept`` marks that document. A text that is NULL or has no words is linked with
    nothing and kept. Rows with the same id are linked through it. Rows without an id have no component and are kept.
    """
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    described = "n_shingles bigint, _set binary, _bands array<bigint>, _sketch binary"
    signed = saved(
        with_arrow_columns(rows, described, lambda: lambda batch: _describe(batch.column("_text"), shingle_words)).drop("_text"),
        "signatures",
    )
    filled = signed.where("_id is not null and _set is not null")
    classes = saved(filled.groupBy("_set").agg(F.min("_id").alias("rep")), "classes")
    same_set = (signed["_set"] == classes["_set"])
    reps = signed.join(classes, same_set & (F.col("_id") == F.col("rep"))).select("rep", "n_shingles", "_bands", "_sketch")

    banded = reps.select("rep", "n_shingles", F.explode("_bands").alias("_key"))
    crowded = banded.groupBy("_key").agg(F.count(F.lit(1)).alias("_size"), F.sum("n_shingles").alias("_load")).where("_size > 1")
    buckets = saved(banded.join(crowded, "_key"), "buckets")
    in_buckets = buckets.select(F.col("rep").alias("_id")).distinct()
    texts = saved(rows.join(in_buckets, "_id", "left_semi"), "candidate-texts")

    known = buckets.groupBy("rep").agg(F.sum("_size").alias("_known"))
    centres = buckets.join(known, "rep").groupBy("_key").agg(
        F.max(F.struct("_known", "rep", "n_shingles")).alias("_centre")
    )
    stars = (
        buckets.join(centres, "_key")
        .select("rep", "n_shingles", F.col("_centre.rep").alias("_to"), F.col("_centre.n_shingles").alias("_n"))
        .where(F.col("rep") != F.col("_to"))
        .where(100 * F.least("_n", "n_shingles") >= percent * F.greatest("_n", "n_shingles"))
        .select(F.greatest("rep", "_to").alias("a"), F.least("rep", "_to").alias("b")).distinct()
    )
    links = saved(_check(stars, texts, shingle_words, percent), "star-links")

    groups = connected_components(links)
    members = buckets.join(groups, F.col("rep") == F.col("node"), "left").select(
        "_key", "rep", "_size", "_load", F.coalesce("component_id", "rep").alias("_group")
    )
    divided = members.groupBy("_key").agg(F.min("_group").alias("_from"), F.max("_group").alias("_to")).where("_from < _to")
    n_blocks = F.ceil(F.greatest(F.col("_size") / BLOCK_TEXTS, F.col("_load") / BLOCK_SHINGLES))
    members = (
        members.join(divided, "_key").withColumn("_block", F.pmod(F.xxhash64("rep"), n_blocks))
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("bigint"), n_blocks - 1)))
        .join(reps.select("rep", "_bands", "_sketch"), "rep")
        .select("_key", F.least("_block", "_other").alias("_low_block"),
                F.greatest("_block", "_other").alias("_high_block"), "_block", "rep", "_group", "_bands", "_sketch")
    )
    least = percent / 100 - LIKELY
    likely = saved(_by_meeting(members, lambda table: _involved(table, least), members.schema), "likely-texts")
    likely = likely.join(texts, F.col("rep") == F.col("_id")).drop("_id")
    more = saved(_by_meeting(likely, lambda table: _joining_links(table, least, shingle_words, percent), "a bigint, b bigint"), "more-links")

    placed = signed.join(classes, same_set, "left").select("_id", "n_shingles", F.when(F.col("_id").isNotNull(), F.col("rep")).alias("rep"))
    several = placed.groupBy("_id").agg(F.collect_set("rep").alias("_reps")).where(F.size("_reps") > 1)
    several = several.select(F.col("_id").alias("a"), F.explode("_reps").alias("b"))
    components = connected_components(links.union(more).union(several))
    component = F.coalesce("component_id", "rep", "_id")
    return placed.join(components, F.col("rep") == F.col("node"), "left").select(
        F.col("_id").alias(id_col), F.col("n_shingles").cast("bigint"), component.alias("component_id"),
        F.coalesce(component == F.col("_id"), F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id, with all its columns.

    Of several rows with that id one stays. Rows without an id all stay.
    """
    found = near_duplicate_groups(docs, shingle_words, percent, id_col, text_col)
    kept = found.where("kept").select(F.col(id_col).alias("_kept")).distinct()
    with_id = docs.join(kept, F.col(id_col) == F.col("_kept"), "left_semi").dropDuplicates([id_col])
    return with_id.unionByName(docs.where(F.col(id_col).isNull()))
