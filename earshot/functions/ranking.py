"""Places within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.sources.tables import stored


def numbered(rows: DataFrame, group: str, order: list[Column], place: str, size: str) -> DataFrame:
    """Add each row's place in its group, from 1, and the group's row count, without a whole group in one task.

    Rows are sorted across the cluster by ``group`` and ``order``; what lies in the ranges before is added to each
    row's place in its own range. No two rows of a group may be equal in ``order``, or their places are arbitrary.
    """
    order = [F.col(group), *order]
    rows = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()))
    rows = rows.withColumn("_range", F.shiftright("_at", 33))
    whole = Window.partitionBy(group)
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy(group, "_range").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows")).select(
        group, "_range", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"), F.sum("_rows").over(whole).alias(size))
    return rows.join(ranges, [group, "_range"]).withColumn(place, F.col("_at") + F.col("_shift")).drop("_at", "_range", "_shift")
