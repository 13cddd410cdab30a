"""Number the rows of a table in a sorted order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.staging import stage

_OFFSET_BITS = 33  # monotonically_increasing_id keeps the row within the partition in so many bits


def in_order(df: DataFrame, *by: str) -> DataFrame:
    """Add ``position``, gapless from 0 in the order of the columns ``by``, nulls first.

    Tasks sort ranges of the table; only their row counts are added up in one place.  Rows
    equal in ``by`` may spread over several ranges and come in any order.
    """
    rows = stage(df, "rows").withColumn("_tie", F.monotonically_increasing_id())
    ranges = rows.repartitionByRange(*by, "_tie").sortWithinPartitions(*by, "_tie").drop("_tie")
    ranges = stage(ranges.withColumn("_at", F.monotonically_increasing_id()), "ordered").withColumn("_range", F.shiftright("_at", _OFFSET_BITS))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    offset = F.col("_at").bitwiseAND(F.lit((1 << _OFFSET_BITS) - 1))
    return ranges.join(F.broadcast(starts), "_range").withColumn("position", F.col("_start") + offset).drop("_at", "_range", "_start")
