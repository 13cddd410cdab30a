"""Command-line runner and the idempotent subscription merge."""

from tidemark import jobs
from tidemark.__main__ import job_names, main


def test_cli_runs_a_job_and_saves_rows(spark, data_root, out_dir):
    assert "analytics_refresh" in job_names() and "build_fact" not in job_names()
    main(["monthly_kpis", f"{data_root}/sf0.001", "--output", out_dir, "--save", f"{out_dir}/saved"])
    saved = spark.read.parquet(f"{out_dir}/saved")
    assert saved.count() == jobs.monthly_kpis(spark, f"{data_root}/sf0.001", out_dir).count()


def test_subscription_merge_is_idempotent(spark, data_root, out_dir):
    folder = f"{data_root}/odd"
    first = jobs.subscription_upsert(spark, folder, out_dir).checkpoint()
    second = jobs.subscription_upsert(spark, folder, out_dir)
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    assert first.select("customer_id").distinct().count() == first.count()
