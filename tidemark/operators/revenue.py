"""Monthly revenue KPIs, the MRR bridge and revenue anomaly flags.

The fact is grouped by month once; every KPI, including the bridge, comes out of
that single aggregate.  The month series is tiny (one row per month), so the
previous-month lookups run as an ordered window over it without a partition key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_ANOMALY, AnomalyPolicy
from tidemark.functions.numeric import as_decimal, pct_half_even, quotient, ratio_half_even

KPI_COLUMNS = [
    "metric_month", "active_customers", "mrr", "collected_revenue", "churned_customers", "payment_failures",
    "avg_csat", "avg_feature_adoption", "arpa", "prior_month_mrr", "mrr_growth_pct", "prior_month_active",
    "logo_churn_rate_pct", "opening_mrr", "expansion_mrr", "contraction_mrr", "closing_mrr",
    "net_revenue_retention_pct",
]
BRIDGE_COLUMNS = [
    "metric_month", "opening_mrr", "expansion_mrr", "contraction_mrr", "closing_mrr", "net_revenue_retention_pct",
]
ANOMALY_COLUMNS = [
    "metric_month", "mrr", "mrr_growth_pct", "logo_churn_rate_pct", "net_revenue_retention_pct",
    "growth_z_score", "flagged",
]


def _money(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(18,2)")


def bridge_aggregates() -> list[Column]:
    """Aggregates of the MRR bridge over fact rows."""
    return [
        _money("mrr_before").alias("opening_mrr"),
        _money("expansion_mrr").alias("expansion_mrr"),
        _money("contraction_mrr").alias("contraction_mrr"),
        _money("ending_mrr").alias("closing_mrr"),
    ]


def net_revenue_retention() -> Column:
    """(opening + expansion + contraction) / opening × 100, exactly 100 on zero opening.

    Expansion includes new accounts' first MRR and contraction includes churn, so the
    figure can exceed 100 through new business.
    """
    retained = F.col("opening_mrr") + F.col("expansion_mrr") + F.col("contraction_mrr")
    return F.when(F.col("opening_mrr") == 0, F.lit(100.0)).otherwise(
        pct_half_even(retained, F.col("opening_mrr"))
    )


def mrr_bridge(fact: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Monthly opening, expansion, contraction and closing MRR with net revenue retention.

    ``by`` adds grouping columns (a null value forms its own group).  Opening MRR is the
    sum of ``mrr_before`` and need not equal last month's closing MRR, because a
    failed payment leaves ``mrr_before`` behind.
    """
    keys = ["metric_month", *(by or [])]
    return (
        fact.groupBy(*keys)
        .agg(*bridge_aggregates())
        .withColumn("net_revenue_retention_pct", net_revenue_retention())
        .select(*keys, *BRIDGE_COLUMNS[1:])
    )


def _rate_vs_prior(numerator: Column, denominator: Column, first: Column) -> Column:
    """Percentage of a prior value: 0 on the first month or on 0/0, null on n/0."""
    return (
        F.when(first, F.lit(0.0))
        .when((numerator == 0) & (denominator == 0), F.lit(0.0))
        .otherwise(pct_half_even(numerator, denominator))
    )


KPI_AGGREGATE_COLUMNS = [
    "metric_month", "active_customers", "mrr", "collected_revenue", "churned_customers", "payment_failures",
    "csat_sum", "csat_n", "adoption_sum", "adoption_n", "opening_mrr", "expansion_mrr", "contraction_mrr",
    "closing_mrr",
]


def kpi_month_aggregates(fact: DataFrame) -> DataFrame:
    """Per-month sums and counts behind the KPIs.

    Each month's row depends only on that month's fact rows, so a refresh can
    recompute just the months it changed; means are kept as exact sums and counts.
    """
    return fact.groupBy("metric_month").agg(
        F.sum("active_customer").cast("bigint").alias("active_customers"),
        _money("ending_mrr").alias("mrr"),
        _money("payment_collected").alias("collected_revenue"),
        F.sum("churned_customer").cast("bigint").alias("churned_customers"),
        F.sum("payment_failures").cast("bigint").alias("payment_failures"),
        F.sum(as_decimal("avg_csat", 6)).cast("decimal(38,6)").alias("csat_sum"),
        F.count("avg_csat").alias("csat_n"),
        F.sum(as_decimal("feature_adoption_avg", 15, 30)).cast("decimal(38,15)").alias("adoption_sum"),
        F.count("feature_adoption_avg").alias("adoption_n"),
        *bridge_aggregates(),
    )


def kpis_from_aggregates(per_month: DataFrame) -> DataFrame:
    """The KPI series from per-month aggregates.

    The previous month is the previous row present, across gaps.  ARPA is null when
    no account is active.  Rates are rounded to 2 places, half to even.
    """
    order = Window.orderBy("metric_month")
    first = F.col("prior_month_mrr").isNull()
    with_prior = per_month.withColumns(
        {
            "avg_csat": F.bround(quotient(F.col("csat_sum"), F.col("csat_n")), 2).cast("double"),
            "avg_feature_adoption": F.bround(quotient(F.col("adoption_sum"), F.col("adoption_n")), 2).cast("double"),
            "prior_month_mrr": F.lag("mrr").over(order),
            "prior_month_active": F.lag("active_customers").over(order),
        }
    )
    return with_prior.withColumns(
        {
            "arpa": ratio_half_even(F.col("mrr"), F.col("active_customers"), 2),
            "mrr_growth_pct": _rate_vs_prior(F.col("mrr") - F.col("prior_month_mrr"), F.col("prior_month_mrr"), first),
            "logo_churn_rate_pct": _rate_vs_prior(F.col("churned_customers"), F.col("prior_month_active"), first),
            "net_revenue_retention_pct": net_revenue_retention(),
        }
    ).select(*KPI_COLUMNS)


def monthly_kpis(fact: DataFrame) -> DataFrame:
    """One row of revenue KPIs per month present in the fact.

    The fact is grouped by month once; the month series (one row per month) then
    gets its previous-month values from an ordered window.
    """
    return kpis_from_aggregates(kpi_month_aggregates(fact))


def revenue_anomalies(kpis: DataFrame, policy: AnomalyPolicy = DEFAULT_ANOMALY) -> DataFrame:
    """Flag months after the warm-up whose growth is large or unusual, or churn high.

    The z-score uses the mean and population deviation of growth over the kept months,
    computed from exact sums: ``z = (n·g − Σg) / sqrt(n·Σg² − (Σg)²)``; a zero
    deviation counts as 1.  Only flagged months are returned.
    """
    everything = Window.partitionBy()
    growth = F.col("mrr_growth_pct").cast("decimal(20,2)")
    kept = kpis.withColumn(
        "_from", F.add_months(F.min("metric_month").over(everything), policy.warmup_months)
    ).where(F.col("metric_month") >= F.col("_from"))
    stats = (
        kept.withColumn("_n", F.count(growth).over(everything).cast("decimal(20,0)"))
        .withColumn("_s1", F.sum(growth).over(everything))
        .withColumn("_s2", F.sum(growth * growth).over(everything))
        .withColumn("_var_n2", F.col("_n") * F.col("_s2") - F.col("_s1") * F.col("_s1"))
    )
    centred = F.col("_n") * growth - F.col("_s1")
    z = F.when(
        F.col("_var_n2") == 0, centred.cast("double") / F.col("_n").cast("double")
    ).otherwise(centred.cast("double") / F.sqrt(F.col("_var_n2").cast("double")))
    scored = stats.withColumn("growth_z_score", F.bround(z.cast("decimal(30,12)"), 2).cast("double"))
    g, lc, zs = F.col("mrr_growth_pct"), F.col("logo_churn_rate_pct"), F.col("growth_z_score")
    flagged = (
        (F.abs(g) >= policy.growth_abs_at_least)
        | (F.abs(zs) >= policy.z_abs_at_least)
        | (lc >= policy.logo_churn_at_least)
        | g.isNull()
        | lc.isNull()
    )
    return scored.withColumn("flagged", F.coalesce(flagged, F.lit(True))).where("flagged").select(*ANOMALY_COLUMNS)
