"""Connected components of a link table, by stars that shrink to one per component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """node and component (its smallest node) of every node in links (columns a, b).

    Every node is led to the smallest node it knows, first among its larger neighbours,
    then among its smaller ones, until each component is a star. Each step is an
    aggregate and a join, so a node with very many links is never gathered anywhere.
    Steps are written to folder, which bounds the lineage.
    """
    spark = links.sparkSession
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    seen, step = None, 0
    while True:
        edges.write.parquet(f"{folder}/links-{step}")
        edges = spark.read.parquet(f"{folder}/links-{step}")
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20)"))).first()
        if mark == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )
        seen, step = mark, step + 1
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = large.union(edges.join(low, "u").select("u", F.col("low").alias("v"))).where("u > v").distinct()
        low = edges.groupBy("u").agg(F.min("v").alias("low"))
        small = edges.join(low, "u")
        edges = small.select("u", F.col("low").alias("v")).union(small.select(F.col("v").alias("u"), F.col("low").alias("v"))).where("u > v").distinct()
