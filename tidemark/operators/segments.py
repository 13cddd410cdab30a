"""Plan-and-region segment summaries and the dashboard queries on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.numeric import mean_half_even
from tidemark.operators.fact import latest_month_rows

SEGMENT_COLUMNS = [
    "plan_name", "region", "active_customers", "mrr", "avg_active_users", "avg_csat", "avg_ticket_count",
    "high_risk_customers",
]


def _segment_aggregates():
    return [
        F.count_distinct("customer_id").alias("active_customers"),
        F.bround(F.coalesce(F.sum("ending_mrr"), F.lit(0)), 2).cast("decimal(18,2)").alias("mrr"),
        mean_half_even("active_users_avg", 2, scale=12, precision=30).alias("avg_active_users"),
        mean_half_even("avg_csat", 2).alias("avg_csat"),
        mean_half_even("ticket_count", 2, scale=0).alias("avg_ticket_count"),
        F.count_if(F.col("risk_band") == "high").alias("high_risk_customers"),
    ]


def segment_history(fact: DataFrame) -> DataFrame:
    """Segment summary by month, plan and region, every month; null plan or region dropped."""
    return (
        fact.where(F.col("plan_name").isNotNull() & F.col("region").isNotNull())
        .groupBy("metric_month", "plan_name", "region")
        .agg(*_segment_aggregates())
        .select("metric_month", *SEGMENT_COLUMNS)
    )


def segment_summary(fact: DataFrame, latest: Column | None = None) -> DataFrame:
    """Latest-month summary by plan and region, inactive and churned accounts included.

    Listed by MRR, then accounts, descending, then plan and region ascending.
    """
    rows = latest_month_rows(fact, latest).where(F.col("plan_name").isNotNull() & F.col("region").isNotNull())
    return (
        rows.groupBy("plan_name", "region")
        .agg(*_segment_aggregates())
        .select(*SEGMENT_COLUMNS)
        .orderBy(F.desc("mrr"), F.desc("active_customers"), "plan_name", "region")
    )


def _top_by_mrr(segments: DataFrame, dim: str) -> DataFrame:
    totals = segments.groupBy(dim).agg(F.sum("mrr").cast("decimal(18,2)").alias("mrr"))
    return totals.orderBy(F.desc("mrr"), F.asc(dim)).limit(1)


def top_region(segments: DataFrame) -> DataFrame:
    """Region with the most MRR in the segment summary; ties go to the first in text order."""
    return _top_by_mrr(segments, "region").select("region", "mrr")


def top_plan(segments: DataFrame) -> DataFrame:
    """Plan with the most MRR in the segment summary; ties go to the first in text order."""
    return _top_by_mrr(segments, "plan_name").select("plan_name", "mrr")


def segment_values(segments: DataFrame) -> DataFrame:
    """Distinct regions and plans as (dimension, value) filter options."""
    long = segments.select(
        F.explode(
            F.array(
                F.struct(F.lit("plan_name").alias("dimension"), F.col("plan_name").alias("value")),
                F.struct(F.lit("region").alias("dimension"), F.col("region").alias("value")),
            )
        ).alias("v")
    ).select("v.dimension", "v.value")
    return long.where(F.col("value").isNotNull()).distinct().orderBy("dimension", "value")


def segment_slice(segments: DataFrame, region: str = "All", plan: str = "All") -> DataFrame:
    """Rows for one region and/or plan ('All' turns a filter off), labelled plan | region."""
    kept = segments
    if region != "All":
        kept = kept.where(F.col("region") == F.lit(region))
    if plan != "All":
        kept = kept.where(F.col("plan_name") == F.lit(plan))
    return kept.select(
        F.concat("plan_name", F.lit(" | "), "region").alias("slice_label"), "mrr", "high_risk_customers"
    )
