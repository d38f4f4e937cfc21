"""Connected components of links between rows, and tables kept between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.context import new_run_dir


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read again. Its steps don't run twice, and lost executors cost nothing."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component_id`` (the smallest node that it can reach) of all nodes in ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node tells its larger neighbours of the smallest one it knows,
    then its smaller ones. That takes a number of rounds which grows with the logarithm of the longest chain.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, state = saved(links, "links"), None
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        links = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smallest = links.groupBy("a").agg(F.min("b").alias("low"))
        links = (
            links.join(smallest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(smallest).distinct()
        )
        links = saved(links, "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("component_id", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component_id")).union(roots)
