"""Suggest known securities for unknown symbols, by likeness of the investment name.

Names are compared by their strings of three characters. Two names whose likeness reaches a threshold
must share a piece among the rarest few of each, so only those are joined: common
pieces such as those of "fund" bring no names together. Each pair of names is then compared in full, once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import blank_to_null

LEAST_PERCENT = 50
BEST = 5


def plain_name(name: Column | str) -> Column:
    """Lower case, each run of other characters than letters and digits as one space, one space at each end; null without any."""
    text = F.trim(F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]+", " "))
    return F.when(text != "", F.concat(F.lit(" "), text, F.lit(" ")))


def _pieces(name: str) -> Column:
    starts = F.sequence(F.lit(1), F.length(name) - 2)
    return F.array_distinct(F.transform(starts, lambda i: F.substring(F.col(name), i, F.lit(3))))


def like_names(names: DataFrame, known: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """(name, known, similarity) for all pairs of distinct names with at least ``percent`` of their pieces in common."""
    sides = names.select("name", F.lit(False).alias("_known")).unionByName(known.select("name", F.lit(True).alias("_known"))).distinct()
    pieces = sides.select("name", "_known", F.explode(_pieces("name")).alias("piece"))
    counts = pieces.groupBy("piece").agg(F.count(F.lit(1)).alias("_n"))
    ranked = pieces.join(counts, "piece").groupBy("name", "_known").agg(F.sort_array(F.collect_list(F.struct("_n", "piece"))).alias("_rare"))
    needed = F.expr(f"CAST((size(_rare) * {percent} + 99) DIV 100 AS INT)")
    rare = ranked.select("name", "_known", F.size("_rare").alias("size"), F.explode(F.slice("_rare", 1, F.size("_rare") - needed + 1)).alias("_rare"))
    rare = rare.select("name", "_known", "size", "_rare.piece")
    other = rare.where("_known").select(F.col("name").alias("known"), F.col("size").alias("known_size"), "piece")
    fits = f"least(size, known_size) * 100 >= greatest(size, known_size) * {percent}"
    pairs = rare.where("NOT _known").join(other, "piece").where(fits).select("name", "known", "size", "known_size").distinct()
    shared = F.size(F.array_intersect(_pieces("name"), _pieces("known")))
    compared = pairs.withColumn("shared", shared).withColumn("either", F.col("size") + F.col("known_size") - F.col("shared"))
    return compared.where(F.col("shared") * 100 >= F.col("either") * percent).select(
        "name", "known", (F.col("shared") / F.col("either")).alias("similarity")
    )


def symbol_suggestions(txn: DataFrame, securities: DataFrame, best: int = BEST, percent: int = LEAST_PERCENT) -> DataFrame:
    """Per symbol that ``securities`` lacks, the securities with the most similar names, ranked; ties share a rank.

    A symbol counts with every investment name it has, and the most similar one decides.
    """
    unknown = (
        txn.select(blank_to_null("symbol").alias("symbol"), plain_name("investment_name").alias("name"))
        .dropna()
        .distinct()
        .join(securities.select("symbol"), "symbol", "left_anti")
    )
    known = securities.select(F.col("symbol").alias("suggested_symbol"), plain_name("investment_name").alias("known")).dropna()
    alike = like_names(unknown.select("name"), known.select(F.col("known").alias("name")), percent)
    found = unknown.join(alike, "name").join(known, "known").groupBy("symbol", "suggested_symbol").agg(F.max("similarity").alias("similarity"))
    rank = F.rank().over(Window.partitionBy("symbol").orderBy(F.desc("similarity")))
    return found.withColumn("rank", rank).where(F.col("rank") <= best)


# DuckDB statement over the export and security tables; it compares every unknown name with every known one.
SYMBOL_SUGGESTIONS_SQL = r"""
WITH names AS (
  SELECT DISTINCT trim(symbol) AS symbol, trim(regexp_replace(lower(investment_name), '[^\p{L}\p{Nd}]+', ' ', 'g')) AS name FROM txn_export
  WHERE trim(symbol) <> '' AND trim(symbol) NOT IN (SELECT symbol FROM securities)),
known AS (SELECT symbol, trim(regexp_replace(lower(investment_name), '[^\p{L}\p{Nd}]+', ' ', 'g')) AS name FROM securities),
n AS (SELECT symbol, list_distinct([substr(' ' || name || ' ', i, 3) FOR i IN range(1, length(name) + 1)]) AS pieces FROM names WHERE name <> ''),
k AS (SELECT symbol, list_distinct([substr(' ' || name || ' ', i, 3) FOR i IN range(1, length(name) + 1)]) AS pieces FROM known WHERE name <> ''),
pairs AS (SELECT n.symbol, k.symbol AS suggested_symbol, len(list_intersect(n.pieces, k.pieces)) AS shared, len(n.pieces) + len(k.pieces) AS total FROM n, k),
best AS (SELECT symbol, suggested_symbol, max(shared / (total - shared)) AS similarity FROM pairs GROUP BY ALL)
SELECT symbol, suggested_symbol, similarity, CAST(rank() OVER (PARTITION BY symbol ORDER BY similarity DESC) AS INTEGER) AS rank
FROM best WHERE similarity >= 0.5 QUALIFY rank <= 5
"""
