"""End-to-end publishing jobs: load the sources, build and publish the fact and
its result tables, define the SQL catalogue and write the management report.

The fact is stored once for each version of its sources, and every result table is derived
from the stored fact.  The outputs of a run form a release (see :mod:`tidemark.plans.releases`):
they replace the earlier ones in one step, after all of them are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import cohorts, reporting, revenue, risk, segments
from tidemark.plans import fact_store, releases
from tidemark.plans.catalog import VIEWS, publish
from tidemark.sources.readers import SourceError, read_sources
from tidemark.sources.schemas import CORE_SOURCES
from tidemark.sources.writers import export_csv, write_all, write_text

RESULT_TABLES = (
    "customer_monthly_metrics", "monthly_kpis", "cohort_retention", "segment_summary",
    "churn_risk_watchlist", "revenue_anomalies",
)

REPORT_TITLE = "Recurring Revenue Report"
REPORT_HEADINGS = ("Executive Summary", "Revenue Anomalies", "Highest-Risk Accounts")


def _counts_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def source_load(spark: SparkSession, source_dir: str, output_dir: str, fmt: str = "parquet") -> DataFrame:
    """Read the five raw feeds with declared schemas and store each unchanged.

    All inputs are opened and checked (existence, column names and types) before any
    table is written.  Returns one row per source with rows read and column count.
    """
    sources = read_sources(spark, source_dir, CORE_SOURCES, fmt)
    folder = releases.new_folder(output_dir)
    counts = write_all(sources, folder)
    releases.make_current(spark, output_dir, folder)
    rows = [(name, counts[name], len(sources[name].columns)) for name in CORE_SOURCES]
    return _counts_frame(spark, rows, "source_name string, row_count bigint, column_count int")


def build_outputs(fact: DataFrame) -> dict[str, DataFrame]:
    """The result tables derived from a (stored) fact."""
    kpis = revenue.monthly_kpis(fact)
    return {
        "monthly_kpis": kpis,
        "cohort_retention": cohorts.cohort_retention(fact),
        "segment_summary": segments.segment_summary(fact),
        "churn_risk_watchlist": risk.churn_risk_watchlist(fact),
        "revenue_anomalies": revenue.revenue_anomalies(kpis),
    }


def report_lines(kpis: DataFrame, segment_summary: DataFrame, watchlist: DataFrame, anomalies: DataFrame) -> DataFrame:
    """The management report as ordered lines: (section, line_no, text).

    Sections: the executive summary of the latest month, one line per flagged revenue
    month (or a fallback line), and the ten highest-risk accounts.
    """
    summary = reporting.executive_summary(kpis, segments.top_region(segment_summary), segments.top_plan(segment_summary))
    fields = [
        ("Latest month", F.date_format("metric_month", "yyyy-MM-dd")),
        ("Active customers", F.col("active_customers").cast("string")),
        ("MRR", F.format_number("mrr", 2)),
        ("ARPA", F.format_number("arpa", 2)),
        ("Net revenue retention %", F.col("net_revenue_retention_pct").cast("string")),
        ("Logo churn %", F.col("logo_churn_rate_pct").cast("string")),
        ("Average CSAT", F.col("avg_csat").cast("string")),
        ("Top region", F.concat_ws(" ", "top_region", F.format_number("top_region_mrr", 2))),
        ("Top plan", F.concat_ws(" ", "top_plan", F.format_number("top_plan_mrr", 2))),
    ]
    summary_lines = summary.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("line_no"), F.concat(F.lit(f"{label}: "), F.coalesce(v, F.lit("n/a"))).alias("text"))
                    for i, (label, v) in enumerate(fields)
                ]
            )
        ).alias("l")
    ).select(F.lit(1).alias("section"), "l.line_no", "l.text")
    anomaly_lines = reporting.anomaly_digest(anomalies).select(
        F.lit(2).alias("section"),
        F.coalesce(F.datediff("metric_month", F.lit("1970-01-01").cast("date")), F.lit(0)).alias("line_no"),
        F.col("message").alias("text"),
    )
    risk_lines = reporting.risk_digest(watchlist).select(
        F.lit(3).alias("section"), F.col("rank").alias("line_no"), F.col("message").alias("text")
    )
    return summary_lines.unionByName(anomaly_lines).unionByName(risk_lines)


def write_report(lines: DataFrame, path: str) -> None:
    """Write the report's lines as text below its title, each section under its heading."""
    headings = [(0, 0, REPORT_TITLE)]
    for section, heading in enumerate(REPORT_HEADINGS, 1):
        headings += [(section, -2, ""), (section, -1, heading)]
    titled = lines.unionByName(lines.sparkSession.createDataFrame(headings, "section int, line_no int, text string"))
    write_text(titled.orderBy("section", "line_no").select("text"), path)


def csv_analytics_build(spark: SparkSession, source_dir: str, output_dir: str) -> DataFrame:
    """Read the five feeds from CSV, export the six result tables as CSV and write the report.

    All inputs are checked before anything is written.  Returns each export's rows and
    columns as read back.
    """
    sources = read_sources(spark, source_dir, CORE_SOURCES, "csv")
    fact = fact_store.fact_of(sources).checkpoint()
    outputs = build_outputs(fact)
    folder = releases.new_folder(output_dir)
    exported = {name: export_csv(df, f"{folder}/{name}") for name, df in {"customer_monthly_metrics": fact, **outputs}.items()}
    write_report(
        report_lines(outputs["monthly_kpis"], outputs["segment_summary"], outputs["churn_risk_watchlist"], outputs["revenue_anomalies"]),
        f"{folder}/report",
    )
    releases.make_current(spark, output_dir, folder)
    rows = [(name, df.count(), len(df.columns)) for name, df in exported.items()]
    return _counts_frame(spark, rows, "output_name string, row_count bigint, column_count int")


def analytics_report(spark: SparkSession, fact: DataFrame, output_dir: str) -> DataFrame:
    """Write the plain-text management report on a stored fact and return its lines."""
    out = build_outputs(fact)
    lines = report_lines(out["monthly_kpis"], out["segment_summary"], out["churn_risk_watchlist"], out["revenue_anomalies"]).checkpoint()
    folder = releases.new_folder(output_dir)
    write_report(lines, f"{folder}/report")
    releases.make_current(spark, output_dir, folder)
    return lines.orderBy("section", "line_no")


def analytics_refresh(spark: SparkSession, source_dir: str, fact_root: str, output_dir: str, database: str = "tidemark") -> DataFrame:
    """Scheduled end-to-end build; returns each published output's row count.

    Steps: open and check all five inputs (failing before any write), store the
    sources unchanged, store the fact if a source has changed, derive and write the
    five result tables from it, write the report, let all of this replace the earlier
    outputs, and define the SQL tables and the two saved views on them.
    """
    sources = read_sources(spark, source_dir, CORE_SOURCES)
    fact_folder = fact_store.current_fact(spark, source_dir, fact_root).folder
    fact = fact_store.read_fact(spark, fact_folder)
    folder = releases.new_folder(output_dir)
    write_all(sources, f"{folder}/sources")
    outputs = build_outputs(fact)
    counts = {"customer_monthly_metrics": fact.count(), **write_all(outputs, folder)}
    stored = {name: spark.read.parquet(f"{folder}/{name}") for name in outputs}
    write_report(
        report_lines(stored["monthly_kpis"], stored["segment_summary"], stored["churn_risk_watchlist"], stored["revenue_anomalies"]),
        f"{folder}/report",
    )
    releases.make_current(spark, output_dir, folder, fact_folder)
    publish(spark, {"customer_monthly_metrics": f"{fact_folder}/{fact_store.TABLE}", **{name: f"{folder}/{name}" for name in outputs}},
            database, f"{output_dir}/catalog")
    for view in VIEWS:
        counts[view] = spark.table(f"`{database}`.`{view}`").count()
    return _counts_frame(spark, [(n, int(counts[n])) for n in [*RESULT_TABLES, *VIEWS]], "output_name string, row_count bigint")


def load_outputs(spark: SparkSession, output_dir: str) -> dict[str, DataFrame]:
    """Read back the result tables and the report lines of the latest finished refresh.

    Tables keep their stored types (months are dates); ``report`` is a one-column
    frame of text lines.  Raises :class:`SourceError` when no refresh has finished yet.
    """
    release = releases.current(spark, output_dir)
    if release is None:
        raise SourceError(f"no refresh has been published at {output_dir}")
    fact = fact_store.read_fact(spark, release.built_from)
    tables = {name: release.table(spark, name) for name in RESULT_TABLES if name != fact_store.TABLE}
    return {fact_store.TABLE: fact, **tables, "report": spark.read.text(f"{release.folder}/report")}


def sql_catalog_publish(spark: SparkSession, source_dir: str, fact_root: str, output_dir: str, database: str | None = None) -> DataFrame:
    """Publish the sources, the fact, KPIs and cohorts as tables plus the two saved views.

    They go to ``database``, by default the session's current one, where their plain names
    resolve.  Temporary views of these names are dropped, as they would hide the published objects.

    Returns the ten published objects with their type and row count.
    """
    database = database or spark.catalog.currentDatabase()
    sources = read_sources(spark, source_dir, CORE_SOURCES)
    fact_folder = fact_store.current_fact(spark, source_dir, fact_root).folder
    fact = fact_store.read_fact(spark, fact_folder)
    folder = releases.new_folder(output_dir)
    written = {**sources, "monthly_kpis": revenue.monthly_kpis(fact), "cohort_retention": cohorts.cohort_retention(fact)}
    counts = {**write_all(written, folder), fact_store.TABLE: fact.count()}
    releases.make_current(spark, output_dir, folder, fact_folder)
    paths = {**{name: f"{folder}/{name}" for name in written}, fact_store.TABLE: f"{fact_folder}/{fact_store.TABLE}"}
    for name in (*paths, *VIEWS):
        spark.catalog.dropTempView(name)
    publish(spark, paths, database, f"{output_dir}/catalog")
    rows = [(name, "table", int(counts[name])) for name in paths]
    rows += [(view, "view", spark.table(f"`{database}`.`{view}`").count()) for view in VIEWS]
    return _counts_frame(spark, rows, "object_name string, object_type string, row_count bigint")
