"""Renewals, lifetime value, falling use, drivers of flagged months and CSV deliveries, on made-up rows worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from tidemark.operators import movements, outlook
from tidemark.plans import deliveries
from tidemark.sources.schemas import CORE_SOURCES, SOURCE_SCHEMAS

D = dt.date
FACT = "customer_id string, metric_month date, ending_mrr decimal(18,2), company_name string, plan_name string, region string, risk_score int, risk_band string"


def fact(spark, rows):
    return spark.createDataFrame([(c, m, Decimal(mrr), "Acme", plan, "EMEA", 57, "high") for c, m, mrr, plan in rows], FACT)


def test_renewals_follow_the_signup_day(spark):
    latest = fact(spark, [("a", D(2026, 6, 1), 30, "Lite"), ("b", D(2026, 6, 1), 0, "Lite"), ("a", D(2026, 5, 1), 5, "Team")])
    contracts = [
        (1, "a", D(2026, 1, 31), 3), (2, "a", D(2025, 6, 30), 12), (3, "a", D(2026, 6, 30), 3), (4, "a", D(2026, 3, 31), 6), (5, "a", D(2026, 7, 5), 1),
        (6, "a", D(2025, 1, 1), None), (7, "a", D(2025, 1, 1), 0), (8, "b", D(2026, 1, 31), 3), (9, "a", D(2025, 12, 31), 2)]
    table = spark.createDataFrame([(*c, False) for c in contracts], "contract_id long, customer_id string, signup_date date, term_months int, cancel_requested boolean")
    got = outlook.renewal_outlook(table, latest).collect()
    assert [(r.contract_id, r.renewal_date) for r in got] == [(1, D(2026, 7, 31)), (5, D(2026, 8, 5)), (9, D(2026, 8, 31)), (3, D(2026, 9, 30)), (4, D(2026, 9, 30))]
    assert {(r.plan_name, r.mrr_at_stake) for r in got} == {("Lite", Decimal("30.00"))}


def test_lifetime_value_weighs_months_by_survival(spark):
    subs = [("a", D(2026, 6, 3), None), ("b", D(2026, 5, 3), None), ("c", D(2026, 4, 3), D(2026, 5, 1)), ("d", D(2026, 4, 3), D(2026, 9, 1)), ("late", D(2026, 8, 1), None)]
    table = spark.createDataFrame([(c, "stable", s, e) for c, s, e in subs], "customer_id string, health_band string, signup_date date, end_date date")
    latest = fact(spark, [("a", D(2026, 6, 1), 30, None), ("b", D(2026, 6, 1), 10, None), ("c", D(2026, 6, 1), 9, None), ("late", D(2026, 6, 1), 9, None)])
    got = {r.customer_id: (r.age_months, r.survival_probability, r.expected_revenue) for r in outlook.customer_lifetime_value(table, latest, horizon_months=2).collect()}
    assert got == {"a": (0, pytest.approx(2 / 3), pytest.approx(40)), "b": (1, 1.0, 20.0)}


def test_falling_use_starts_an_episode(spark):
    start = D(2025, 1, 1)
    days = [(start + dt.timedelta(i), "a", w, None if w else 10 if i < 100 else 5) for i in range(140) for w in (None, "w")]
    usage = spark.createDataFrame(days, "usage_date date, customer_id string, workspace_id string, active_users long")
    subs = spark.createDataFrame([("a", start + dt.timedelta(150))], "customer_id string, end_date date")
    row, = outlook.usage_decline_episodes(usage, subs).collect()
    users = [10 if i < 100 else 5 for i in range(140)]
    ratios = {i: round(3 * sum(users[i - 27:i + 1]) / sum(users[i - 83:i + 1]), 3) for i in range(83, 140)}
    low = [i for i, r in ratios.items() if r < 0.72]
    assert low[0] == 120
    assert tuple(row) == ("a", start + dt.timedelta(120), start + dt.timedelta(low[-1]), len(low), min(ratios.values()), 30)


def test_drivers_add_up_to_the_change(spark):
    rows = fact(spark, [("a", D(2025, 1, 1), 1000, "Team"), ("b", D(2025, 1, 1), 1900, None), ("a", D(2025, 3, 1), 1290, "Team"), ("c", D(2025, 3, 1), 1, "Lite"), ("c", D(2025, 4, 1), 7, "Lite")])
    rows = rows.selectExpr("*", "'x' industry", "null::string acquisition_channel", "'SMB' company_segment")
    got = {(r.dimension, r.value): r for r in movements.revenue_anomaly_drivers(rows, spark.createDataFrame([(D(2025, 3, 1),)], "metric_month date")).collect()}
    assert len(got) == 7
    assert tuple(got["plan_name", "Team"])[3:] == (Decimal(1290), Decimal(1000), Decimal(290), 10.0)
    assert tuple(got["plan_name", None])[3:] == (Decimal(0), Decimal(1900), Decimal(-1900), -65.52)
    assert got["acquisition_channel", None].mrr_change == Decimal(-1609)


def test_a_delivery_is_loaded_once_and_broken_records_are_kept(spark, out_dir):
    raw, root = f"{out_dir}/raw", f"{out_dir}/loaded"
    for name in CORE_SOURCES:
        columns = SOURCE_SCHEMAS[name].fieldNames()
        records = [",".join(columns)]
        if name == "customers":
            records += ['1,"a, ""b""\nc",2025-01-01,,,,,,,,,', '2,"",2025-01-01,,,,,,,,,', "3,short,2025-01-01,,,,,,,,", '4,"long, er",2025-01-01,,,,,,,,,,', "5,odd,n/a,,,,,,,,,"]
        spark.createDataFrame([("\n".join(records),)], "text string").coalesce(1).write.text(f"{raw}/{name}.csv")
    counts = deliveries.load(spark, raw, root).collect()
    assert len(counts) == 20
    assert {(r.source_name, r.outcome): r.record_count for r in counts if r.record_count} == {
        ("customers", "loaded"): 2, ("customers", "too_few_fields"): 1, ("customers", "too_many_fields"): 1, ("customers", "bad_value"): 1}
    loaded = spark.read.parquet(f"{deliveries.loaded_folder(spark, root)}/customers.parquet")
    assert sorted((r.customer_id, r.company_name, r.region) for r in loaded.collect()) == [("1", 'a, "b"\nc', None), ("2", "", None)]
    assert {(r.outcome, r.record.strip()[:8]) for r in deliveries.broken_records(spark, root).collect()} == {
        ("too_few_fields", "3,short,"), ("too_many_fields", '4,"long,'), ("bad_value", "5,odd,n/")}
    folder = deliveries.loaded_folder(spark, root)
    assert deliveries.load(spark, raw, root).collect() == counts and deliveries.loaded_folder(spark, root) == folder
