"""The dashboard's tables, served from storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import cohorts, reporting, revenue, risk, segments
from tidemark.plans import fact_store, releases
from tidemark.sources.writers import write_all

PANELS = ("kpi_scorecard", "kpi_trends", "segment_values", "segment_slice", "cohort_matrix", "anomaly_listing", "latest_customer_snapshot")


def panels(fact: DataFrame) -> dict[str, DataFrame]:
    """The tables of the dashboard, by the names in PANELS."""
    kpis, summary = revenue.monthly_kpis(fact), segments.segment_summary(fact)
    return {
        "kpi_scorecard": reporting.kpi_scorecard(kpis),
        "kpi_trends": reporting.kpi_trends(kpis),
        "segment_values": segments.segment_values(summary),
        "segment_slice": segments.segment_slice(summary),
        "cohort_matrix": cohorts.cohort_matrix(cohorts.cohort_retention(fact)),
        "anomaly_listing": reporting.anomaly_listing(revenue.revenue_anomalies(kpis)),
        "latest_customer_snapshot": risk.latest_customer_snapshot(fact),
    }


def refresh(spark: SparkSession, source_dir: str, fact_root: str, root: str) -> DataFrame:
    """Bring the stored panels in line with the sources; return each with its row count.

    While no source file has changed, the stored panels stand and no source row is read.  After
    any change all are built from the new fact and replace the earlier ones together.
    """
    fact = fact_store.current_fact(spark, source_dir, fact_root)
    release = releases.current(spark, root)
    if release is None or release.built_from != fact.built_from:
        folder = releases.new_folder(root)
        write_all(panels(fact_store.read_fact(spark, fact.folder)), folder)
        release = releases.make_current(spark, root, folder, fact.built_from)
    return spark.createDataFrame([(name, release.table(spark, name).count()) for name in PANELS], "panel string, row_count long")


def read_panel(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored panel, as of the latest refresh."""
    release = releases.current(spark, root)
    if release is None:
        raise LookupError(f"no dashboard has been stored at {root}")
    return release.table(spark, name)
