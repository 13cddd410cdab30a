"""Report lines, dashboard series and saved-query listings over the result tables.

All inputs here are small result tables (one row per month, segment or listed
account), so the one-row frames below are joined without shuffling large data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import fixed2, text_or_empty

NO_ANOMALY_MESSAGE = "No material revenue anomalies were flagged in the current series."


def kpi_trends(kpis: DataFrame) -> DataFrame:
    return kpis.select(
        "metric_month", "mrr", "collected_revenue", "net_revenue_retention_pct", "logo_churn_rate_pct"
    ).orderBy("metric_month")


def kpi_scorecard(kpis: DataFrame) -> DataFrame:
    """Latest month's headline figures and the change in active accounts.

    The change comes from a previous-row window over the month series (one row per
    month), so it is null when there is only one month.
    """
    order = Window.orderBy("metric_month")
    with_change = kpis.withColumn(
        "active_change", (F.col("active_customers") - F.lag("active_customers").over(order)).cast("bigint")
    )
    return with_change.orderBy(F.desc("metric_month")).limit(1).select(
        "metric_month", "active_customers", "active_change", "mrr", "mrr_growth_pct", "arpa",
        "net_revenue_retention_pct", "logo_churn_rate_pct",
    )


def executive_summary(kpis: DataFrame, region: DataFrame, plan: DataFrame) -> DataFrame:
    """One row for the latest month with the leading region and plan by MRR.

    ``region`` and ``plan`` are the one-row outputs of the top-region and top-plan
    queries; a missing row leaves its columns null.  No row when there are no KPIs.
    """
    latest = kpis.orderBy(F.desc("metric_month")).limit(1).select(
        "metric_month", "active_customers", "mrr", "arpa", "net_revenue_retention_pct",
        "logo_churn_rate_pct", "avg_csat",
    )
    one = F.lit(1).alias("_one")
    r = region.select(one, F.col("region").alias("top_region"), F.col("mrr").alias("top_region_mrr"))
    p = plan.select(one, F.col("plan_name").alias("top_plan"), F.col("mrr").alias("top_plan_mrr"))
    # Every side has at most one row, all with the same key, so the joins cannot fan out.
    return latest.withColumn("_one", F.lit(1)).join(r, "_one", "left").join(p, "_one", "left").drop("_one")


def anomaly_listing(anomalies: DataFrame) -> DataFrame:
    return anomalies.select(
        F.date_format("metric_month", "yyyy-MM").alias("month_label"),
        "mrr", "mrr_growth_pct", "logo_churn_rate_pct", "net_revenue_retention_pct", "growth_z_score", "flagged",
    ).orderBy("month_label")


def anomaly_digest(anomalies: DataFrame) -> DataFrame:
    """One message per flagged month, or one fallback line when none is flagged."""
    lines = anomalies.select(
        "metric_month",
        F.concat(
            F.date_format("metric_month", "yyyy-MM-dd"),
            F.lit(": MRR growth "), fixed2("mrr_growth_pct"),
            F.lit("%, logo churn "), fixed2("logo_churn_rate_pct"),
            F.lit("%, NRR "), fixed2("net_revenue_retention_pct"), F.lit("%"),
        ).alias("message"),
    )
    # A one-row frame left-joined to the line count yields the fallback only when
    # there are no lines, without pulling anything to the driver.
    count = lines.agg(F.count(F.lit(1)).alias("_n"))
    fallback = count.where(F.col("_n") == 0).select(
        F.lit(None).cast("date").alias("metric_month"), F.lit(NO_ANOMALY_MESSAGE).alias("message")
    )
    return lines.unionByName(fallback)


def risk_digest(watchlist: DataFrame, top_n: int = 10) -> DataFrame:
    """Report lines for the first ``top_n`` watchlist accounts in rank order."""
    order = [F.desc("risk_score"), F.desc("ending_mrr"), F.asc("customer_id")]
    # The limit leaves at most top_n rows, so the unpartitioned rank window is small.
    first = watchlist.orderBy(*order).limit(top_n)
    ranked = first.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    message = F.concat(
        text_or_empty("customer_id"), F.lit(" | "), text_or_empty("company_name"),
        F.lit(" | plan="), text_or_empty("plan_name"),
        F.lit(" | region="), text_or_empty("region"),
        F.lit(" | risk="), text_or_empty("risk_score"), F.lit(" ("), text_or_empty("risk_band"), F.lit(")"),
        F.lit(" | payment_failures="), text_or_empty("payment_failures"),
        F.lit(" | high_priority_tickets="), text_or_empty("high_priority_tickets"),
        F.lit(" | avg_csat="), fixed2("avg_csat", null_text=""),
    )
    return ranked.select("rank", message.alias("message")).orderBy("rank")
