"""The SQL catalogue: saved views and saved queries over the published tables.

Names in the SQL text are the published table names.  :func:`run_sql` binds
DataFrames to those names as temporary views, so the same text runs on the
published tables or on any DataFrames a job has at hand.

Rounding: the views round half away from zero (SQL ``ROUND``), on exact decimal
means; the DataFrame tables round half to even.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

# Saved view: active accounts and MRR per month and plan.
MONTHLY_PLAN_MIX = """
SELECT metric_month,
       plan_name,
       COUNT(*) AS active_customers,
       CAST(ROUND(SUM(ending_mrr), 2) AS DECIMAL(18,2)) AS mrr
FROM customer_monthly_metrics
WHERE active_customer = 1
GROUP BY metric_month, plan_name
"""

# Saved view: MRR, satisfaction and risk per month and region, churned accounts included.
REGIONAL_HEALTH_SUMMARY = """
SELECT metric_month,
       region,
       CAST(ROUND(SUM(ending_mrr), 2) AS DECIMAL(18,2)) AS mrr,
       CAST(ROUND(SUM(CAST(avg_csat AS DECIMAL(38,18)))
                  / CAST(COUNT(avg_csat) AS DECIMAL(19,0)), 2) AS DOUBLE) AS avg_csat,
       CAST(ROUND(SUM(CAST(risk_score AS DECIMAL(38,18)))
                  / CAST(COUNT(risk_score) AS DECIMAL(19,0)), 2) AS DOUBLE) AS avg_risk_score,
       COUNT_IF(risk_band = 'high') AS high_risk_accounts
FROM customer_monthly_metrics
GROUP BY metric_month, region
"""

# Saved query: the six most recent months of headline KPIs.
LATEST_KPI_SNAPSHOT = """
SELECT metric_month, active_customers, mrr, arpa, logo_churn_rate_pct, net_revenue_retention_pct
FROM monthly_kpis
ORDER BY metric_month DESC
LIMIT 6
"""

# Saved query: every cohort retention row by cohort and tenure.
COHORT_LISTING = """
SELECT signup_month, months_since_signup, retained_customers, cohort_size, retention_rate_pct
FROM cohort_retention
ORDER BY signup_month, months_since_signup
"""

# Saved query: every high-risk account of the latest month, riskiest first.
HIGH_RISK_ACCOUNTS = """
SELECT customer_id, company_name, region, plan_name, ending_mrr, risk_score, risk_band,
       payment_failures, high_priority_tickets, avg_csat
FROM customer_monthly_metrics
WHERE metric_month = (SELECT MAX(metric_month) FROM customer_monthly_metrics)
  AND risk_band = 'high'
ORDER BY risk_score DESC, ending_mrr DESC, customer_id ASC
"""

# Saved query: plan mix by month ascending and MRR descending.
PLAN_MIX_LISTING = """
SELECT metric_month, plan_name, active_customers, mrr
FROM monthly_plan_mix
ORDER BY metric_month ASC, mrr DESC, plan_name ASC NULLS LAST
"""

# Saved query: regional health by month and MRR, both descending.
REGIONAL_HEALTH_LISTING = """
SELECT metric_month, region, mrr, avg_csat, avg_risk_score, high_risk_accounts
FROM regional_health_summary
ORDER BY metric_month DESC, mrr DESC, region ASC NULLS LAST
"""

VIEWS = {
    "monthly_plan_mix": MONTHLY_PLAN_MIX,
    "regional_health_summary": REGIONAL_HEALTH_SUMMARY,
}

SAVED_QUERIES = {
    "latest_kpi_snapshot": LATEST_KPI_SNAPSHOT,
    "cohort_listing": COHORT_LISTING,
    "high_risk_accounts": HIGH_RISK_ACCOUNTS,
    "plan_mix_listing": PLAN_MIX_LISTING,
    "regional_health_listing": REGIONAL_HEALTH_LISTING,
}


def run_sql(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run catalogue SQL with each keyword DataFrame bound to its name.

    The views named by the SQL (``monthly_plan_mix``, ``regional_health_summary``)
    are bound too, on top of the given fact, when the SQL refers to them.
    """
    def run(text: str) -> DataFrame:
        return spark.sql(re.sub(r"\b(FROM|JOIN)\s+(\w+)", lambda m: f"{m[1]} {{{m[2]}}}" if m[2] in tables else m[0], text), **tables)

    for view, text in VIEWS.items():
        if view in sql and view not in tables:
            tables[view] = run(text)
    return run(sql)


def publish(spark: SparkSession, tables: dict[str, str], database: str, location: str) -> None:
    """Register stored tables and recreate the saved views in ``database``.

    ``tables`` maps table names to their storage paths.  Tables are external: dropping
    one forgets its definition and never deletes its files.  Views are dropped and
    recreated over the registered tables.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    for name, path in tables.items():
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet")
        if any(c.isPartition for c in spark.catalog.listColumns(f"{database}.{name}")):
            spark.catalog.recoverPartitions(f"{database}.{name}")
    current = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        for view, text in VIEWS.items():
            spark.sql(f"DROP VIEW IF EXISTS `{database}`.`{view}`")
            # Qualify table names so a same-named temporary view cannot shadow them.
            qualified = re.sub(r"\bFROM (\w+)", lambda m: f"FROM `{database}`.`{m.group(1)}`", text)
            spark.sql(f"CREATE VIEW `{database}`.`{view}` AS {qualified}")
    finally:
        spark.catalog.setCurrentDatabase(current)
