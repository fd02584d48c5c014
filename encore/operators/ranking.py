"""Ranks over a whole table without funnelling it through one task.

A window with no partition key moves every row to one task. Instead the rows
are range-partitioned and sorted on the rank order, each partition is
counted, and a row's rank is the number of rows in earlier partitions plus
its position inside its own partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.session import shared_root

_PART = "__rank_part"
_POS = "__rank_pos"


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name`` = 1, 2, ... over the whole table in the order ``order``.

    ``order`` must be a total order (end it with a unique key); ties are then
    impossible and the ranks have no gaps.
    """
    shared_root(df.sparkSession)
    ordered = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = ordered.groupBy(_PART).agg(
        F.count(F.lit(1)).alias("__n"), F.min(_POS).alias("__first")
    )
    # At most one row per partition, so one task handles the running sum.
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        _PART,
        "__first",
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"),
    )
    ranked = ordered.join(F.broadcast(offsets), _PART).withColumn(
        name, (F.col("__offset") + F.col(_POS) - F.col("__first") + 1).cast("bigint")
    )
    return ranked.drop(_PART, _POS, "__first", "__offset")
