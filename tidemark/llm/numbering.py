"""Running totals over groups of any size."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def slices_for(rows: int) -> int:
    """As many slices of a group as each slice then has rows."""
    return max(1, math.isqrt(max(0, rows)))


def running_total(df: DataFrame, group: str, order: str, ties: list[Column], amount: str, slices: int, out: str) -> DataFrame:
    """Add ``out``: the sum of ``amount`` over the rows of the group that come before.

    ``group`` is never null.  ``order`` names a long column spread evenly over all longs,
    such as a hash.  Each group is cut into ``slices`` ranges of it; a window adds up
    within a slice, and the totals of the slices before are added, so no task sees a
    whole group.
    """
    from_zero = F.shiftright(order, 11) + F.lit(1 << 52)
    df = df.withColumn("_run_slice", F.floor(from_zero / F.lit(float(1 << 53)) * F.lit(slices)).cast("int"))
    totals = df.groupBy(group, "_run_slice").agg(F.sum(amount).alias("_run_total"))
    earlier = Window.partitionBy(group).orderBy("_run_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(group, "_run_slice", F.coalesce(F.sum("_run_total").over(earlier), F.lit(0)).alias("_run_start"))
    within = Window.partitionBy(group, "_run_slice").orderBy(order, *ties).rowsBetween(Window.unboundedPreceding, -1)
    summed = df.withColumn("_run_before", F.coalesce(F.sum(amount).over(within), F.lit(0)))
    return summed.join(starts, [group, "_run_slice"]).withColumn(out, F.col("_run_start") + F.col("_run_before")).drop("_run_slice", "_run_start", "_run_before")
