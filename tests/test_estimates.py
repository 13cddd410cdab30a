"""Approximate and derived statistics against brute-force answers."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.functions.dates import month_start
from tidemark.sources.readers import read_source


@pytest.fixture(scope="module")
def usage(spark, data_root):
    return read_source(spark, f"{data_root}/sf0.01", "daily_product_usage")


def test_active_account_estimates_within_five_percent(spark, data_root, usage):
    exact = {
        r.m: r.n
        for r in usage.where(F.col("customer_id").isNotNull())
        .groupBy(month_start("usage_date").alias("m"))
        .agg(F.count_distinct("customer_id").alias("n"))
        .collect()
    }
    approx = {r.metric_month: r.approx_accounts for r in jobs.approx_monthly_active_accounts(spark, f"{data_root}/sf0.01").collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_percentiles_meet_the_rank_bounds(spark, data_root, usage):
    values = {}
    for r in usage.where(F.col("active_users").isNotNull()).select(month_start("usage_date").alias("m"), "active_users").collect():
        values.setdefault(r.m, []).append(r.active_users)
    for r in jobs.approx_usage_percentiles(spark, f"{data_root}/sf0.01").collect():
        xs = np.array(values[r.metric_month])
        n = len(xs)
        assert r.p50_users <= r.p90_users <= r.p99_users
        for q, v in ((0.5, r.p50_users), (0.9, r.p90_users), (0.99, r.p99_users)):
            assert v in xs
            assert (xs <= v).sum() >= (q - 0.01) * n and (xs >= v).sum() >= (1 - q - 0.01) * n


def test_top_api_accounts_equal_brute_force(spark, data_root, usage):
    totals = {}
    for r in usage.where(F.col("customer_id").isNotNull()).groupBy(month_start("usage_date").alias("m"), "customer_id").agg(
        F.sum("api_calls").alias("t")
    ).collect():
        totals.setdefault(r.m, []).append((-r.t, r.customer_id))
    got = {}
    for r in jobs.approx_top_api_accounts(spark, f"{data_root}/sf0.01").collect():
        got.setdefault(r.metric_month, []).append((r.rank, r.customer_id, r.api_calls_estimate))
    for m, rows in totals.items():
        best = sorted(rows)[:10]
        assert sorted(got[m]) == [(i + 1, c, float(-t)) for i, (t, c) in enumerate(best)]


def test_steady_state_matches_power_iteration(spark, data_root):
    folder = f"{data_root}/sf0.01"
    fact = jobs.build_fact(spark, folder).select("customer_id", "metric_month", "risk_band").collect()
    bands = ["high", "medium", "low"]
    by_key = {(r.customer_id, r.metric_month): r.risk_band for r in fact}
    counts = np.zeros((3, 3))
    for (c, m), band in by_key.items():
        nxt = (m.replace(year=m.year + (m.month == 12), month=m.month % 12 + 1))
        if (c, nxt) in by_key:
            counts[bands.index(band), bands.index(by_key[(c, nxt)])] += 1
    p = np.array([row / row.sum() if row.sum() else np.eye(3)[i] for i, row in enumerate(counts)])
    u = np.full(3, 1 / 3)
    avg = np.zeros(3)
    for _ in range(20000):
        avg += u
        u = u @ p
    expected = avg / 20000
    got = {r.risk_band: r for r in jobs.risk_band_steady_state(spark, folder).collect()}
    assert [got[b].share for b in bands] == pytest.approx(list(expected), abs=1e-3)
    assert [got["high"].p_to_high, got["high"].p_to_medium, got["high"].p_to_low] == pytest.approx(list(p[0]))
