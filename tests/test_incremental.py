"""Incremental fact maintenance: state after each cut, replays and the final state."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.operators import fact as fact_ops
from tidemark.plans import incremental
from tidemark.sources.readers import read_sources
from tidemark.sources.schemas import CORE_SOURCES
from tidemark.streaming import alerts


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _fact_at(sources, cut):
    avail = dict(sources)
    for feed, col in incremental.ARRIVAL.items():
        avail[feed] = sources[feed].where(F.col(col) <= F.lit(cut).cast("timestamp_ntz"))
    return fact_ops.customer_monthly_metrics(
        avail["customers"], avail["subscriptions"], avail["billing_events"], avail["daily_product_usage"],
        avail["support_tickets"],
    )


def test_each_cut_matches_a_full_rebuild_and_replays_change_nothing(spark, data_root, out_dir):
    sources = read_sources(spark, f"{data_root}/odd", CORE_SOURCES)
    state = f"{out_dir}/state"
    cuts = incremental.default_cuts(sources, days_before=(400, 60))
    stored = lambda: spark.read.parquet(f"{state}/customer_monthly_metrics").select(*fact_ops.FACT_COLUMNS)
    assert incremental.refresh(spark, sources, state, cuts[0])
    assert _same(stored(), _fact_at(sources, cuts[0]))
    assert incremental.refresh(spark, sources, state, cuts[1])
    after_second = stored().checkpoint()
    assert _same(after_second, _fact_at(sources, cuts[1]))
    # A stop after the writes but before the cut was recorded: the same delta again.
    delta = {
        feed: sources[feed].where(
            (F.col(col) > F.lit(cuts[0]).cast("timestamp_ntz")) & (F.col(col) <= F.lit(cuts[1]).cast("timestamp_ntz"))
        )
        for feed, col in incremental.ARRIVAL.items()
    }
    incremental.apply_delta(
        spark, state, delta, incremental.cut_version(cuts[1]), sources["customers"], sources["subscriptions"]
    )
    assert _same(stored(), after_second)
    assert not incremental.refresh(spark, sources, state, cuts[1])
    assert incremental.refresh(spark, sources, state, cuts[2] + dt.timedelta(seconds=1))
    assert _same(stored(), jobs.build_fact(spark, f"{data_root}/odd"))


def test_result_tables_follow_each_refresh(spark, data_root, out_dir):
    from tidemark.operators import cohorts, revenue, risk, segments

    folder = f"{data_root}/sf0.001"
    sources = read_sources(spark, folder, CORE_SOURCES)
    state = f"{out_dir}/state"
    for cut in incremental.default_cuts(sources, days_before=(300, 45)):
        incremental.refresh(spark, sources, state, cut)
        fact = _fact_at(sources, cut)
        expected = {
            "monthly_kpis": revenue.monthly_kpis(fact),
            "cohort_retention": cohorts.cohort_retention(fact),
            "segment_summary": segments.segment_summary(fact),
            "churn_risk_watchlist": risk.churn_risk_watchlist(fact),
            "revenue_anomalies": revenue.revenue_anomalies(revenue.monthly_kpis(fact)),
        }
        for name, df in expected.items():
            stored = spark.read.parquet(f"{state}/results/{name}").select(*df.columns)
            assert _same(stored, df), name


def test_a_stopped_refresh_is_finished_at_its_own_cut(spark, data_root, out_dir, monkeypatch):
    sources = read_sources(spark, f"{data_root}/odd", CORE_SOURCES)
    state = f"{out_dir}/state"
    first, later = incremental.default_cuts(sources, days_before=(60,))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(incremental, "rebuild_customers", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            incremental.refresh(spark, sources, state, first)
    assert incremental.refresh(spark, sources, state, later)
    stored = spark.read.parquet(f"{state}/customer_monthly_metrics").select(*fact_ops.FACT_COLUMNS)
    assert _same(stored, _fact_at(sources, later))


def _altered(sources, status="paused"):
    """The sources after some subscriptions changed their status and some customers lost their region."""
    some = F.xxhash64("customer_id") % 3 == 0
    return {**sources, "subscriptions": sources["subscriptions"].withColumn("status", F.when(some, status).otherwise(F.col("status"))),
            "customers": sources["customers"].withColumn("region", F.when(~some, F.col("region")))}


def test_changed_customers_are_rebuilt_with_and_without_new_rows(spark, data_root, out_dir):
    sources = read_sources(spark, f"{data_root}/odd", CORE_SOURCES)
    first, last = incremental.default_cuts(sources, days_before=(60,))
    stored = lambda: spark.read.parquet(f"{out_dir}/customer_monthly_metrics").select(*fact_ops.FACT_COLUMNS)
    incremental.refresh(spark, sources, out_dir, first)
    assert incremental.refresh(spark, _altered(sources), out_dir, last)
    assert _same(stored(), _fact_at(_altered(sources), last))
    assert incremental.refresh(spark, _altered(sources, "closed"), out_dir, last)
    assert _same(stored(), _fact_at(_altered(sources, "closed"), last))
    assert not incremental.refresh(spark, _altered(sources, "closed"), out_dir, last)


def _stored_bytes(folder):
    return {os.path.join(d, f): os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(folder) for f in files if f.endswith(".parquet")}


def test_a_small_delta_writes_little_and_versions_fold(spark, data_root, out_dir, monkeypatch):
    usage = read_sources(spark, f"{data_root}/sf0.001", ["daily_product_usage"])["daily_product_usage"]
    feed, folder = "daily_product_usage", f"{out_dir}/partials"
    merged = lambda: incremental.PARTIALS[feed][1](incremental.read_partials(spark, out_dir, feed).drop("bucket"))
    slices = [usage.where(F.dayofmonth("usage_date") % 4 == i) for i in range(4)]
    few = usage.orderBy("customer_id", "usage_date").limit(5).checkpoint()
    incremental.add_partials(spark, out_dir, feed, slices[0], 0)
    before = _stored_bytes(folder)
    for _ in range(2):  # the second time replays the same rows
        incremental.add_partials(spark, out_dir, feed, few, 1)
        after = _stored_bytes(folder)
        assert before.items() <= after.items() and sum(after.values()) - sum(before.values()) < sum(before.values()) / 5
    monkeypatch.setattr(incremental, "MOST_VERSIONS", 1)
    for version in (2, 3, 3):
        incremental.add_partials(spark, out_dir, feed, slices[version - 1], version)
    expected = slices[0].unionByName(few).unionByName(slices[1]).unionByName(slices[2])
    assert _same(merged(), incremental.PARTIALS[feed][0](expected))


def test_replaced_input_starts_a_new_state_and_added_files_do_not(spark, data_root, out_dir):
    raw, state = f"{out_dir}/raw", f"{out_dir}/state"
    for feed in incremental.ARRIVAL:
        spark.read.parquet(f"{data_root}/sf0.001/{feed}.parquet").limit(50).write.parquet(f"{raw}/{feed}.parquet")
    first = incremental.state_folder(spark, raw, state)
    spark.read.parquet(f"{data_root}/sf0.001/support_tickets.parquet").limit(5).write.mode("append").parquet(f"{raw}/support_tickets.parquet")
    assert incremental.state_folder(spark, raw, state) == first
    spark.read.parquet(f"{data_root}/sf0.001/support_tickets.parquet").limit(55).write.mode("overwrite").parquet(f"{raw}/support_tickets.parquet")
    second = incremental.state_folder(spark, raw, state)
    assert second != first and incremental.state_folder(spark, raw, state) == second


def test_the_last_alert_can_be_withdrawn(spark, out_dir, monkeypatch):
    facts = {0: "high", 1: "low"}

    def fold(spark, state_dir, new_rows, version, customers, subscriptions):
        fact = spark.sql(f"select 'c1' customer_id, date'2024-01-01' metric_month, 57 risk_score, '{facts[version]}' risk_band")
        fact.write.mode("overwrite").parquet(f"{state_dir}/customer_monthly_metrics")
        return fact.select("customer_id")

    monkeypatch.setattr(alerts, "apply_delta", fold)
    batch = spark.createDataFrame([], ", ".join(f"{name} struct<customer_id: string>" for name in alerts.FEEDS))
    alerts.process_batch(batch, 0, out_dir, None, None)
    assert [r.customer_id for r in alerts.current_alerts(spark, out_dir).collect()] == ["c1"]
    alerts.process_batch(batch, 1, out_dir, None, None)
    assert alerts.current_alerts(spark, out_dir).count() == 0
