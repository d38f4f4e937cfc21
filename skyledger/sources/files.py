"""File sources for Structured Streaming.

A landed feed is either a folder of Parquet files or a single file. A streaming file source needs a
folder, so a single file is read as its parent folder restricted by ``pathGlobFilter`` to that name.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a file rather than a folder (checked through the Hadoop file system)."""
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(sc._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isFile())


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame over the Parquet files at ``path``; files added later are picked up by the
    next trigger. The schema defaults to the one the files currently have."""
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        parent, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)
