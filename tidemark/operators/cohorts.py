"""Logo retention by signup cohort and tenure."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import pct_half_even

COHORT_COLUMNS = ["signup_month", "months_since_signup", "retained_customers", "cohort_size", "retention_rate_pct"]


def with_cohort_size(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Add cohort size (the count at tenure 0) and the retention rate to cohort counts."""
    cohort = Window.partitionBy(*keys)
    return counts.withColumn(
        "cohort_size", F.max(F.when(F.col("months_since_signup") == 0, F.col("retained_customers"))).over(cohort)
    ).withColumn("retention_rate_pct", pct_half_even(F.col("retained_customers"), F.col("cohort_size")))


def cohort_counts(fact: DataFrame) -> DataFrame:
    """Active accounts per signup month and tenure.

    The fact has one row per customer and month, so within a signup cohort each
    tenure maps to one month and the count of active rows is the count of distinct
    accounts; counts of different cohorts are independent, so a refresh can
    recompute just the cohorts it changed.
    """
    return (
        fact.where((F.col("active_customer") == 1) & F.col("signup_month").isNotNull())
        .groupBy("signup_month", "months_since_signup")
        .agg(F.count(F.lit(1)).alias("retained_customers"))
    )


def cohort_retention_from_counts(counts: DataFrame) -> DataFrame:
    return with_cohort_size(counts, ["signup_month"]).select(*COHORT_COLUMNS)


def cohort_retention(fact: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Active accounts per cohort and tenure over the cohort's active accounts at tenure 0.

    A cohort is a signup month (optionally split further by ``by``).  Only active
    rows count; a tenure with nobody active has no row; an account that lapses and
    returns counts again.  A cohort with nobody active at tenure 0 has null size and
    rate.  The cohort size comes from a window over the cohort's own rows, so no
    second shuffle or join is needed.
    """
    keys = [*(by or []), "signup_month"]
    active = fact.where((F.col("active_customer") == 1) & F.col("signup_month").isNotNull())
    for k in by or []:
        active = active.where(F.col(k).isNotNull())
    counts = active.groupBy(*keys, "months_since_signup").agg(
        F.count_distinct("customer_id").alias("retained_customers")
    )
    return with_cohort_size(counts, keys).select(*keys, *COHORT_COLUMNS[1:])


def cohort_matrix(retention: DataFrame, max_tenure: int = 41) -> DataFrame:
    """Pivot retention to one row per cohort and one column per tenure 0..max_tenure.

    The tenure values are given explicitly, so the schema is fixed and Spark needs no
    extra pass to discover pivot values.
    """
    tenures = list(range(max_tenure + 1))
    wide = (
        retention.where(F.col("months_since_signup").between(0, max_tenure))
        .groupBy("signup_month")
        .pivot("months_since_signup", tenures)
        .agg(F.max("retention_rate_pct"))
    )
    # Cohorts whose every shown tenure is out of range still get a row.
    cohorts = retention.select("signup_month").distinct()
    wide = cohorts.join(wide, "signup_month", "left")
    return wide.select(
        F.date_format("signup_month", "yyyy-MM").alias("cohort_label"),
        *[F.col(f"`{t}`").cast("double").alias(f"tenure_{t}") for t in tenures],
    ).orderBy("cohort_label")
