"""Source checks, publishing behaviour, invariants and plan shape."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.plans import refresh, releases
from tidemark.operators import fact as fact_ops
from tidemark.sources import readers
from tidemark.sources.readers import SourceError, read_source, read_sources
from tidemark.sources.schemas import SOURCE_SCHEMAS


def test_missing_source_fails_before_anything_is_read(spark, out_dir):
    with pytest.raises(SourceError):
        read_sources(spark, out_dir, ["customers"])


def test_mistyped_source_is_rejected(spark, data_root, out_dir):
    df = spark.read.parquet(f"{data_root}/sf0.001/plans.parquet").withColumn("tier", F.col("tier").cast("string"))
    df.write.parquet(f"{out_dir}/plans.parquet")
    with pytest.raises(SourceError, match="mistyped"):
        read_source(spark, out_dir, "plans")


def test_columns_bind_by_name(spark, data_root, out_dir):
    df = spark.read.parquet(f"{data_root}/sf0.001/plans.parquet")
    df.select(*reversed(df.columns)).write.parquet(f"{out_dir}/plans.parquet")
    assert read_source(spark, out_dir, "plans").columns == ["plan_name", "tier", "monthly_price", "is_retired"]


def test_csv_round_trip(spark, data_root, out_dir):
    src = read_source(spark, f"{data_root}/sf0.001", "subscriptions")
    src.write.option("header", True).csv(f"{out_dir}/subscriptions.csv")
    back = read_source(spark, out_dir, "subscriptions", fmt="csv")
    assert sorted(back.collect()) == sorted(src.collect())


@pytest.mark.parametrize("company, end, tasks", [
    ('"A ""b"", c"', "\n", "many"), ('"A ""b"", c"', "\r\n", "many"), ("plain", "\n", "many"),
    ('"A\nb, ""c"""', "\n", "one"), ('"A\rb"', "\n", "one"), ('A "b', "\n", "one"),
])
def test_a_large_csv_file_is_read_by_many_tasks_where_lines_are_records(spark, tmp_path, monkeypatch, company, end, tasks):
    # Made-up customers; one record lacks its last fields.
    columns = [f.name for f in SOURCE_SCHEMAS["subscriptions"]]
    rows = [f"C{i},{company},2024-01-01,2024-01-01,,active,Basic,Basic,good" for i in range(2000)]
    file = tmp_path / "subscriptions.csv" / "delivery.csv"
    file.parent.mkdir()
    file.write_bytes(end.join([",".join(columns), *rows, "C-short,x", ""]).encode())
    (file.parent / "more.csv").write_bytes(end.join([",".join(columns), rows[0], ""]).encode())
    whole = readers.read_csv(spark, str(file.parent), "subscriptions", broken="_record").collect()
    monkeypatch.setattr(readers, "LARGE_CSV_BYTES", 10_000)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        read = readers.read_csv(spark, str(file.parent), "subscriptions", broken="_record")
        most = read.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        assert sorted(map(str, read.collect())) == sorted(map(str, whole)) and len(whole) == 2002
        assert (most < 1000) == (tasks == "many")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_source_load_stores_sources_unchanged(spark, data_root, out_dir):
    folder = f"{data_root}/sf0.001"
    counts = {r.source_name: (r.row_count, r.column_count) for r in jobs.source_load(spark, folder, out_dir).collect()}
    assert len(counts) == 5
    raw = spark.read.parquet(f"{folder}/billing_events.parquet")
    stored = releases.current(spark, f"{out_dir}/sources").table(spark, "billing_events")
    assert counts["billing_events"] == (raw.count(), 12)
    assert stored.exceptAll(raw).count() == 0 and raw.exceptAll(stored).count() == 0


def test_analytics_refresh_is_repeatable(spark, data_root, out_dir):
    folder = f"{data_root}/sf0.001"
    first = {r.output_name: r.row_count for r in jobs.analytics_refresh(spark, folder, out_dir).collect()}
    second = {r.output_name: r.row_count for r in jobs.analytics_refresh(spark, folder, out_dir).collect()}
    assert first == second and len(first) == 8
    assert first["customer_monthly_metrics"] == jobs.build_fact(spark, folder).count()
    fact_folder = releases.current(spark, f"{out_dir}/fact").folder
    assert any(n.startswith("metric_month=") for n in os.listdir(f"{fact_folder}/customer_monthly_metrics"))
    report = refresh.load_outputs(spark, f"{out_dir}/refresh")["report"].collect()
    text = [r.value for r in report]
    assert text[0] == "Recurring Revenue Report" and text[3].startswith("Latest month: ")
    assert [line for line in text if line in ("Executive Summary", "Revenue Anomalies", "Highest-Risk Accounts")] == [
        "Executive Summary", "Revenue Anomalies", "Highest-Risk Accounts"]


def test_catalogue_objects_are_queryable(spark, data_root, out_dir):
    folder = f"{data_root}/sf0.001"
    jobs.monthly_plan_mix(spark, f"{data_root}/odd")  # leaves a session view of the same name on other data
    listed = {r.object_name: (r.object_type, r.row_count) for r in jobs.sql_catalog_publish(spark, folder, out_dir).collect()}
    assert len(listed) == 10
    for name, (_, n) in listed.items():
        assert spark.table(name).count() == n


def test_fact_invariants(spark, data_root):
    fact = jobs.build_fact(spark, f"{data_root}/odd")
    assert fact.groupBy("customer_id", "metric_month").count().where("count > 1").count() == 0
    assert fact.where(F.col("net_mrr_change") != F.col("expansion_mrr") + F.col("contraction_mrr")).count() == 0
    billed = spark.read.parquet(f"{data_root}/odd/billing_events.parquet")
    assert fact.count() == billed.select("customer_id", F.trunc("billing_month", "MM")).distinct().count()


def test_results_do_not_depend_on_partitioning(spark, data_root):
    folder = f"{data_root}/sf0.001"
    wide = sorted(jobs.monthly_kpis(spark, folder).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        narrow = sorted(jobs.monthly_kpis(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert wide == narrow


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_python_udfs_and_prune_columns(spark, data_root):
    folder = f"{data_root}/sf0.001"
    plan = _plan(jobs.build_fact(spark, folder))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    usage_scan = [line for line in plan.splitlines() if "daily_product_usage" in line and "ReadSchema" in line]
    assert usage_scan and all("workspace_id" not in line for line in usage_scan)


def test_watchlist_is_a_top_k(spark, data_root):
    plan = _plan(jobs.churn_risk_watchlist(spark, f"{data_root}/sf0.001"))
    assert "TakeOrderedAndProject" in plan


def test_late_restatement_reads_billing_once(spark, data_root):
    from tidemark.operators.quality import late_data_restatement

    billing = read_source(spark, f"{data_root}/sf0.001", "billing_events")
    plan = _plan(late_data_restatement(billing, dt.datetime(2026, 1, 1)))
    assert plan.count("FileScan parquet") == 1


def test_published_outputs_read_back_and_export(spark, data_root, out_dir):
    from tidemark.sources.writers import export_csv

    folder = f"{data_root}/sf0.001"
    counts = {r.output_name: r.row_count for r in jobs.analytics_refresh(spark, folder, out_dir).collect()}
    outputs = refresh.load_outputs(spark, f"{out_dir}/refresh")
    for name in ("monthly_kpis", "cohort_retention", "segment_summary", "churn_risk_watchlist", "revenue_anomalies"):
        assert outputs[name].count() == counts[name]
    assert dict(outputs["monthly_kpis"].dtypes)["metric_month"] == "date"
    kpis = outputs["monthly_kpis"]
    assert export_csv(kpis, f"{out_dir}/export/monthly_kpis").count() == kpis.count()
    back = spark.read.schema(kpis.schema).option("header", True).csv(f"{out_dir}/export/monthly_kpis")
    assert sorted(back.collect()) == sorted(kpis.collect())


def test_closing_mrr_equals_mrr_and_tenure_zero_is_full(spark, data_root):
    folder = f"{data_root}/sf0.01"
    kpis = jobs.monthly_kpis(spark, folder)
    assert kpis.where(F.col("closing_mrr") != F.col("mrr")).count() == 0
    cohorts = jobs.cohort_retention(spark, folder)
    assert cohorts.where((F.col("months_since_signup") == 0) & (F.col("retention_rate_pct") != 100.0)).count() == 0


def test_windows_over_customer_rows_are_partitioned_by_customer(spark, data_root):
    from tidemark.operators.catalogue import read_catalogue
    from tidemark.operators.lifecycle import billing_ledger

    folder = f"{data_root}/sf0.001"
    src = read_sources(spark, folder, ["subscriptions", "plans", "payment_attempts"])
    ledger = billing_ledger(src["subscriptions"], read_catalogue(src["plans"]), src["payment_attempts"])
    for df in (jobs.build_fact(spark, folder), ledger):
        windows = [line for line in _plan(df).splitlines() if "Window [" in line or line.strip().startswith("Window")]
        assert windows
        assert all("customer_id" in line for line in windows)
