"""Running totals per group in a fixed row order, spread evenly however hot a group is.

A plain ``sum().over(partitionBy(group).orderBy(...))`` puts every row of a group in
one task, and so does any window keyed by group and day: one account-symbol pair,
even one pair on one day, can hold a large share of a ledger. The running totals
here are a distributed prefix sum instead:

1. Rows are range-partitioned on the full order (group, day, ties). Each partition
   holds about the same number of rows, and a hot group spans several partitions.
   The ranged rows are checkpointed so partition numbers stay fixed on recompute.
2. Within each (partition, group) the rows are summed in order.
3. Each (partition, group) total is one small row. The totals of the group's earlier
   partitions are found with a window over that table, at most one row per partition.
4. That offset is joined back on (partition, group) and added. Only groups that go on
   from an earlier partition have one, so there are fewer offsets than partitions and
   they are broadcast.

A total is null from its first null term onwards, as in a sum that does not skip
missing values. Rows with a null order date come after all dated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from ledgerlens.session import checkpoint_root

_NULL_DAY = "_rt_undated"
_DAY = "_rt_day"
_PART = "_rt_part"


def running_totals(
    rows: DataFrame,
    keys: list[str],
    day: str,
    ties: list[str],
    measures: dict[str, tuple[str, DataType]],
    partitions: int | None = None,
) -> DataFrame:
    """Add running totals of ``measures`` per ``keys`` ordered by ``day`` then ``ties``.

    ``measures`` maps an input column to (output column, output type). The output
    keeps every input row and column and adds one column per measure. Rows equal in
    the whole order are copies and may take their totals in either order.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = rows.withColumn(_NULL_DAY, F.col(day).isNull()).withColumn(
        _DAY, F.coalesce(F.col(day), F.lit("1970-01-01").cast("date"))
    )
    within_group = [_NULL_DAY, _DAY, *ties]
    ranged = (
        staged.repartitionByRange(n, *keys, *within_group)
        .withColumn(_PART, F.spark_partition_id())
        .checkpoint(eager=True)
    )

    upto = Window.partitionBy(_PART, *keys).orderBy(*within_group).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    in_part = []
    for value in measures:
        in_part.append(F.sum(value).over(upto).alias(f"_rt_in_sum_{value}"))
        in_part.append(F.count_if(F.col(value).isNull()).over(upto).alias(f"_rt_in_nul_{value}"))
    local = ranged.select("*", *in_part)

    part_aggs = []
    for value in measures:
        part_aggs.append(F.sum(value).alias(f"_rt_part_sum_{value}"))
        part_aggs.append(F.count_if(F.col(value).isNull()).alias(f"_rt_part_nul_{value}"))
    parts = ranged.groupBy(_PART, *keys).agg(*part_aggs)

    earlier = Window.partitionBy(*keys).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    before: list[Column] = []
    for value in measures:
        before.append(
            F.coalesce(F.sum(f"_rt_part_sum_{value}").over(earlier), F.lit(0)).alias(f"_rt_pre_sum_{value}")
        )
        before.append(
            F.coalesce(F.sum(f"_rt_part_nul_{value}").over(earlier), F.lit(0)).alias(f"_rt_pre_nul_{value}")
        )
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(_PART)).alias("_rt_place")
    offsets = parts.select(_PART, *keys, *before, place).where(F.col("_rt_place") > 1)

    joined = local.join(F.broadcast(offsets), on=[_PART, *keys], how="left")
    outputs = []
    for value, (name, dtype) in measures.items():
        nulls = F.coalesce(f"_rt_pre_nul_{value}", F.lit(0)) + F.col(f"_rt_in_nul_{value}")
        total = F.coalesce(f"_rt_pre_sum_{value}", F.lit(0)) + F.col(f"_rt_in_sum_{value}")
        outputs.append(F.when(nulls == F.lit(0), total).cast(dtype).alias(name))
    helper = [c for c in joined.columns if c.startswith("_rt_")]
    return joined.select(*[c for c in joined.columns if c not in helper], *outputs)


def day_end_totals(
    rows: DataFrame,
    keys: list[str],
    day: str,
    measures: dict[str, tuple[str, DataType]],
) -> DataFrame:
    """One row per (keys, day) with each measure's running total at the end of the day.

    Rows with a null ``day`` are left out. The day totals are partially aggregated
    before the shuffle, so the data moved is one row per group and day.
    """
    aggs = []
    for value in measures:
        aggs.append(F.sum(value).alias(f"_de_sum_{value}"))
        aggs.append(F.count_if(F.col(value).isNull()).alias(f"_de_nul_{value}"))
    days = rows.where(F.col(day).isNotNull()).groupBy(*keys, day).agg(*aggs)
    upto = Window.partitionBy(*keys).orderBy(day).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    outputs = []
    for value, (name, dtype) in measures.items():
        nulls = F.sum(f"_de_nul_{value}").over(upto)
        total = F.sum(f"_de_sum_{value}").over(upto)
        outputs.append(F.when(nulls == F.lit(0), total).cast(dtype).alias(name))
    return days.select(*keys, day, *outputs)
