"""Loads of DataFrames into Parquet tables: replace, append, per-batch append, merge and high-water.

No table format with ``MERGE`` is assumed. A merge computes the merged rows as a DataFrame (target rows
whose key is not in the source, plus all source rows). Two ways to store the result:

* ``merge_into_partitions`` (used by the warehouse): the table is partitioned and only the partitions
  the merge touches are rewritten, with dynamic partition overwrite; the cost follows the size of the
  change, not of the table. The merged partitions are written and recorded beside the table before it is
  touched. Spark replaces partitions one after another, so a stopped merge leaves some of them old or gone;
  the next merge or ``read_merged`` finishes it from the record.
* ``load_upsert``: the whole merged table is written as a new version folder ``<table>/v=<n>`` that
  becomes current only once recorded in ``<table>/_versions``, so a failed write never exposes half a
  table. Suited to small tables and to first loads.

Nothing is deleted by either. On a catalog whose tables support it, ``DataFrame.mergeInto`` does the
same work in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.context import new_run_dir


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def load_replace(df: DataFrame, path: str) -> None:
    """Create or fully rebuild the table at ``path`` (the input must not read ``path`` itself)."""
    df.write.mode("overwrite").parquet(path)


def load_append(df: DataFrame, path: str) -> None:
    """Create on the first run and append afterwards."""
    df.write.mode("append").parquet(path)


def loaded_batches(spark: SparkSession, path: str) -> DataFrame:
    """Batches already present in a batch-partitioned table (empty when the table does not exist)."""
    existing = read_if_exists(spark, path)
    if existing is None or "batch" not in existing.columns:
        return spark.createDataFrame([], "batch string")
    return existing.select(F.col("batch").cast("string").alias("batch")).distinct()


def unloaded_batches(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Rows of ``df`` whose ``batch`` is not yet in the batch-partitioned table at ``path``."""
    return df.join(loaded_batches(spark, path), "batch", "left_anti")


def write_batches(df: DataFrame, path: str) -> None:
    """Write ``df`` partitioned by ``batch`` with dynamic partition overwrite: only the batches present
    in ``df`` are (re)written, so repeating an interrupted load rewrites instead of duplicating."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(path)
    )


def append_new_batches(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Append the rows of ``df`` whose ``batch`` is not yet in the table at ``path``; the table's batch
    folders are the record of what was loaded."""
    write_batches(unloaded_batches(spark, df, path), path)


# ------------------------------------------------------------------------------------- versioned merges

def _versions_path(path: str) -> str:
    return f"{path.rstrip('/')}/_versions"


def current_version(spark: SparkSession, path: str) -> int | None:
    log = read_if_exists(spark, _versions_path(path))
    if log is None:
        return None
    return log.agg(F.max("version")).first()[0]


def read_versioned(spark: SparkSession, path: str) -> DataFrame | None:
    """The current version of a merge table, or None when it has none yet."""
    v = current_version(spark, path)
    return None if v is None else spark.read.parquet(f"{path.rstrip('/')}/v={v}")


def write_version(spark: SparkSession, df: DataFrame, path: str) -> int:
    """Write ``df`` as the next version of the table at ``path`` and record it as current."""
    v = (current_version(spark, path) or 0) + 1
    df.write.mode("errorifexists").parquet(f"{path.rstrip('/')}/v={v}")
    spark.createDataFrame([(v,)], "version int").coalesce(1).write.mode("append").parquet(_versions_path(path))
    return v


def _same_key(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition on ``keys`` with NULL equal to NULL, so rows with a missing key are replaced by
    the source's rows with a missing key instead of piling up on every rerun."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def merge_rows(target: DataFrame | None, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key does not occur in ``source``, plus every source row. Target rows sharing a
    key with several source rows are all replaced by all of them; keys are compared with NULL equal to
    NULL, so merging the same source twice leaves the table unchanged."""
    if target is None:
        return source
    present = source.select(*keys).distinct()
    kept = target.join(present, _same_key(target, present, keys), "left_anti")
    return kept.unionByName(source.select(*target.columns))


def load_upsert(spark: SparkSession, source: DataFrame, path: str, keys: Sequence[str]) -> int:
    """Merge ``source`` into the table at ``path`` on ``keys`` (replace matching, insert the rest, delete
    nothing) and return the new version number. A rerun with the same source writes the same rows."""
    merged = merge_rows(read_versioned(spark, path), source, keys)
    return write_version(spark, merged, path)


def filter_high_water(source: DataFrame, target: DataFrame | None, column: str) -> DataFrame:
    """Rows of ``source`` strictly later than the target's greatest ``column``; all rows when the target
    is missing or empty. Once there is a mark, NULL values never pass.

    The mark is an uncorrelated scalar subquery, so it is computed by Spark inside the same plan and
    never travels through the driver.
    """
    if target is None:
        return source
    mark = target.select(F.max(column)).scalar()
    return source.where(mark.isNull() | (F.col(column) > mark))


def _written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so that what follows doesn't evaluate it again."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _contents(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per key, how many rows there are and a sum of their hashes, which any changed row changes."""
    rows = F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), rows.alias("_rows"))


def _record_path(path: str) -> str:
    folder, _, name = path.rstrip("/").rpartition("/")
    return f"{folder}/_merges/{name}"


def _record(spark: SparkSession, path: str, merge: str, rows: str | None, done: bool) -> None:
    entry = spark.createDataFrame([(merge, rows, done)], "merge string, rows string, done boolean")
    entry.coalesce(1).write.mode("append").parquet(_record_path(path))


def _replace_partitions(rows: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite the partitions that ``rows`` name. One that is to be empty comes as a row of NULLs but for its name."""
    kept = rows.where("_kept").drop("_kept")
    kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path)
    emptied = rows.groupBy(partition_col).agg(F.bool_or("_kept").alias("_any")).where("not _any")
    for value, _ in emptied.toLocalIterator():
        kept.drop(partition_col).limit(0).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{partition_col}={value}")


def read_merged(spark: SparkSession, path: str, partition_col: str) -> DataFrame | None:
    """The partitioned table at ``path``, after finishing a merge that was stopped; None if its first load never ended."""
    log = read_if_exists(spark, _record_path(path))
    if log is not None:
        open_ = log.groupBy("merge").agg(F.max("rows").alias("rows"), F.bool_or("done").alias("done")).where("not done").collect()
        for merge, rows, _ in open_:
            if rows is None:
                return None
            _replace_partitions(spark.read.parquet(rows), path, partition_col)
            _record(spark, path, merge, rows, True)
    return read_if_exists(spark, path)


def merge_into_partitions(
    spark: SparkSession,
    source: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_col: str,
    partition_expr: Column,
    whole_table: bool = False,
) -> None:
    """Merge ``source`` into the partitioned table at ``path`` on ``keys``: all rows of a key that the source
    has are replaced by the source's, other source rows are inserted, and nothing is deleted.

    Rows without a key match nothing, so they are inserted. With ``whole_table`` the source is the table's
    full contents computed anew, and its keyless rows replace the older ones.

    Only keys whose rows differ from the table's are merged, and only the partitions that hold or held
    them are rewritten, so merging the same rows again writes nothing. A partition that loses all its rows
    is left with an empty file. Partition values must be plain text, such as months.
    """
    source = source.withColumn(partition_col, partition_expr)
    target = read_merged(spark, path, partition_col)
    if target is None:
        first = uuid.uuid4().hex
        _record(spark, path, first, None, False)
        source.write.mode("overwrite").partitionBy(partition_col).parquet(path)
        _record(spark, path, first, None, True)
        return
    source = _written(source.select(*target.columns), "merge-source")

    def on(left: DataFrame, right: DataFrame) -> Column:
        return _same_key(left, right, keys) if whole_table else reduce(and_, (left[k] == right[k] for k in keys))

    present = source.select(*keys).distinct()
    before = _contents(target.join(present, on(target, present), "left_semi"), keys, _values(target, partition_col))
    after = _contents(source, keys, _values(target, partition_col))
    same = on(after, before) & (after["_n"] == before["_n"]) & (after["_rows"] == before["_rows"])
    changed = _written(after.join(before, same, "left_anti").select(*keys), "merge-keys")
    if not changed.isEmpty():
        plan_replacement(target, source, changed, path, partition_col, on)
        read_merged(spark, path, partition_col)


def _values(table: DataFrame, partition_col: str) -> list[str]:
    return [c for c in table.columns if c != partition_col]


def plan_replacement(
    target: DataFrame, source: DataFrame, changed: DataFrame, path: str, partition_col: str,
    on: Callable[[DataFrame, DataFrame], Column],
) -> None:
    """Write and record what ``read_merged`` then puts in place: the partitions that hold rows of the ``changed`` keys, with the
    source's rows for these keys. ``on`` says which rows of the table have a changed key."""
    spark, keys = target.sparkSession, changed.columns
    new_rows = source.join(changed, _same_key(source, changed, keys), "left_semi")
    old_places = target.join(changed, on(target, changed), "left_semi").select(partition_col)
    touched = _written(new_rows.select(partition_col).union(old_places).distinct(), "merge-partitions")
    affected = target.join(touched, partition_col, "left_semi")
    merged = affected.join(changed, on(affected, changed), "left_anti").unionByName(new_rows)
    marks = touched.select(*(F.col(c) if c == partition_col else F.lit(None).cast(target.schema[c].dataType).alias(c) for c in target.columns))
    rows = merged.withColumn("_kept", F.lit(True)).unionByName(marks.withColumn("_kept", F.lit(False)))
    merge, place = uuid.uuid4().hex, new_run_dir(spark, "merged")
    rows.write.parquet(place)
    _record(spark, path, merge, place, False)


def delete_keys(spark: SparkSession, path: str, doomed: DataFrame, partition_col: str) -> None:
    """Delete all rows whose key is in ``doomed`` (its columns are the key) from the partitioned table at ``path``.

    Only partitions that hold such rows are rewritten, from a record as in a merge, so a stopped deletion is finished by the
    next ``read_merged``. A key with a NULL matches nothing.
    """
    target = read_merged(spark, path, partition_col)
    keys = _written(doomed.dropna().distinct(), "deleted-keys")

    def on(left: DataFrame, right: DataFrame) -> Column:
        return reduce(and_, (left[k] == right[k] for k in keys.columns))

    if not target.join(keys, on(target, keys), "left_semi").isEmpty():
        plan_replacement(target, spark.createDataFrame([], target.schema), keys, path, partition_col, on)
        read_merged(spark, path, partition_col)


def repair_table(
    spark: SparkSession, full: DataFrame, path: str, key: str, partition_col: str, partition_expr: Column, key_ranges: int = 4096,
) -> tuple[DataFrame, DataFrame]:
    """Make the table at ``path`` equal to ``full``, and return the old and the new rows of every key that differed.

    Both sides are first summed up by ranges of keys (by the key's hash), a count and a sum of row hashes each. Only ranges that
    differ are compared key by key, and only partitions with a differing key are rewritten. Rows without a key are one group.
    """
    full = _written(full.withColumn(partition_col, partition_expr), "repair-full")
    target = read_merged(spark, path, partition_col)
    if target is None:
        merge_into_partitions(spark, full, path, [key], partition_col, F.col(partition_col), True)
        return full.limit(0), full
    columns = _values(target, partition_col)
    key_range = F.pmod(F.xxhash64(key), F.lit(key_ranges)).alias("_range")
    full = full.select(*target.columns)

    def differing(old: DataFrame, new: DataFrame, by: str) -> DataFrame:
        sides = _contents(old, [by], columns).withColumn("_side", F.lit(1)).unionByName(_contents(new, [by], columns).withColumn("_side", F.lit(2)))
        same = (F.count(F.lit(1)) == 2) & (F.min("_n") == F.max("_n")) & (F.min("_rows") == F.max("_rows"))
        return sides.groupBy(by).agg(same.alias("_same")).where("not _same").select(by)

    ranged = [side.select("*", key_range) for side in (target, full)]
    ranges = _written(differing(*ranged, "_range"), "repair-ranges")
    old, new = (side.join(ranges, "_range", "left_semi").drop("_range") for side in ranged)
    changed = _written(differing(old, new, key), "repair-keys")
    on = lambda left, right: _same_key(left, right, [key])
    old, new = (_written(side.join(changed, on(side, changed), "left_semi"), "repair-rows") for side in (old, new))
    if not changed.isEmpty():
        plan_replacement(target, full, changed, path, partition_col, on)
        read_merged(spark, path, partition_col)
    return old, new
