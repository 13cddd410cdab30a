"""State history, revenue movements and CSV files on small rows made up for the tests."""

import datetime as dt
from decimal import Decimal as M

from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.operators import history, movements, quality, rollups
from tidemark.sources.readers import read_source
from tidemark.sources.schemas import BILLING_EVENTS, CUSTOMERS, DAILY_PRODUCT_USAGE, PLANS, SUBSCRIPTION_HISTORY, SUBSCRIPTIONS
from tidemark.sources import writers
from tidemark.sources.writers import export_csv

D = dt.date
LADDER = [("Lite", 0, M("39.00"), False), ("Team", 1, M("129.00"), False)]


def changes(spark, *rows):
    """Log rows (id, customer, effective date, status, plan), recorded in the order of their ids."""
    return spark.createDataFrame(
        [(i, c, day, status, plan, "stable", dt.datetime(2026, 1, 1) + dt.timedelta(hours=i)) for i, c, day, status, plan in rows],
        SUBSCRIPTION_HISTORY)


def event(customer, month, plan, kind, before, after, number="1"):
    amount = M(0) if kind == "churn" else M(after)
    return (f"{customer}-{month}-{number}", customer, month, month, plan, kind, amount, amount, M(before), M(after), M(after) - M(before), dt.datetime(2026, 1, 1))


def test_renewals_and_corrections_begin_no_period(spark):
    log = changes(spark, (1, "a", D(2025, 3, 1), "active", "Lite"), (2, "a", D(2025, 4, 1), "active", "Lite"),
                  (3, "a", D(2025, 5, 9), "active", "Enterprise"), (4, "a", D(2025, 5, 9), "active", "Team"))
    got = [tuple(r)[:5] for r in history.subscription_state_history(log).orderBy("valid_from").collect()]
    assert got == [("a", D(2025, 3, 1), D(2025, 5, 8), "active", "Lite"), ("a", D(2025, 5, 9), None, "active", "Team")]


def test_the_fact_shows_each_months_own_state(spark, data_root):
    log = changes(spark, (1, "a", D(2025, 1, 5), "active", "Lite"), (2, "a", D(2025, 5, 12), "active", "Team"),
                  (3, "a", D(2025, 7, 3), "churned", "Team"), (4, "a", D(2025, 8, 1), "churned", "Lite"))
    one = jobs.build_fact(spark, f"{data_root}/sf0.001").limit(1).withColumn("customer_id", F.lit("a"))
    months = [D(2024, 12, 1), D(2025, 4, 1), D(2025, 5, 1), D(2025, 7, 1), D(2025, 9, 1)]
    fact = one.drop("metric_month").join(spark.createDataFrame([(m,) for m in months], "metric_month date")).select(*one.columns)
    got = history.point_in_time_metrics(fact, history.subscription_state_history(log)).orderBy("metric_month")
    assert [(r.status, r.current_plan, r.end_date) for r in got.collect()] == [
        (None, None, None), ("active", "Lite", None), ("active", "Team", None), ("churned", "Team", D(2025, 7, 3)),
        ("churned", "Lite", D(2025, 7, 3))]


def test_plan_moves_pass_over_churns_and_missing_plans(spark):
    events = spark.createDataFrame([
        event("a", D(2025, 1, 1), "Lite", "invoice_paid", 0, 39), event("a", D(2025, 2, 1), None, "invoice_paid", 39, 39),
        event("a", D(2025, 3, 1), "Team", "invoice_paid", 39, 129), event("a", D(2025, 4, 1), "Lite", "invoice_paid", 129, 39),
        event("a", D(2025, 5, 1), "Lite", "churn", 39, 0), event("a", D(2025, 6, 1), "Team", "invoice_paid", 0, 129),
    ], BILLING_EVENTS)
    got = movements.expansion_by_plan_move(events, spark.createDataFrame(LADDER, PLANS)).orderBy("metric_month").collect()
    assert [tuple(r) for r in got] == [
        (D(2025, 3, 1), "Lite", "Team", "up", 1, M("90.00"), M("0.00")), (D(2025, 4, 1), "Team", "Lite", "down", 1, M("0.00"), M("-90.00"))]


def test_leakage_lists_every_kind_of_gap(spark):
    schedule = spark.createDataFrame([("a", D(2025, 1, 1), "Team"), ("a", D(2025, 2, 1), "Team"), ("b", D(2025, 1, 1), "Lite"), ("b", D(2025, 2, 1), "Lite")],
                                     "customer_id string, metric_month date, plan_name string")
    subs = spark.createDataFrame([("b", "B", D(2025, 1, 1), D(2025, 1, 1), D(2025, 2, 9), "churned", "Lite", "Lite", "stable")], SUBSCRIPTIONS)
    events = spark.createDataFrame([event("a", D(2025, 1, 1), "Team", "invoice_paid", 0, 39), event("b", D(2025, 1, 1), "Lite", "invoice_paid", 0, 39),
                                    event("c", D(2025, 1, 1), "Lite", "invoice_paid", 0, 39)], BILLING_EVENTS)
    got = movements.revenue_leakage(schedule, subs, spark.createDataFrame(LADDER, PLANS), events).orderBy("customer_id", "billing_month")
    assert [(r.customer_id, r.issue, r.difference) for r in got.collect()] == [
        ("a", "underbilled", M("-90.00")), ("a", "not_billed", M("-129.00")), ("c", "not_expected", M("39.00"))]


def test_backtest_counts_churn_within_the_horizon(spark):
    rows = [("a", D(2025, m, 1), 1, int(m == 4), "high" if m == 3 else "low", 0.5 if m == 3 else 1.0) for m in range(1, 9)]
    fact = spark.createDataFrame(rows, "customer_id string, metric_month date, active_customer int, churned_customer int, risk_band string, usage_ratio_vs_trailing_3m double")
    fact = fact.withColumns({"payment_failures": F.lit(0), "high_priority_tickets": F.lit(0), "avg_csat": F.lit(5.0), "contraction_mrr": F.lit(0)})
    got = {r.signal: tuple(r)[1:] for r in movements.risk_signal_backtest(fact).collect()}
    assert len(got) == 9
    assert got["all"] == (5, 3, 60.0, 100.0, 1.0)
    assert got["usage_drop"] == got["band_high"] == (1, 1, 100.0, 33.33, 1.67)
    assert got["low_csat"] == (0, 0, None, 0.0, None)


def test_cohort_revenue_can_exceed_its_start(spark):
    rows = [(D(2025, 1, 1), 0, 1, M("100.00")), (D(2025, 1, 1), 0, 1, M("100.00")), (D(2025, 1, 1), 4, 1, M("129.00")), (D(2025, 1, 1), 4, 0, M("5.00"))]
    fact = spark.createDataFrame(rows, "signup_month date, months_since_signup int, active_customer int, ending_mrr decimal(18,2)")
    got = movements.cohort_revenue_retention(fact).orderBy("months_since_signup").collect()
    assert [(r.cohort_mrr, r.net_revenue_retention_pct) for r in got] == [(M("200.00"), 100.0), (M("200.00"), 64.5)]


def usage_row(day, users, workspace=None):
    return (day, "a", workspace, users, 1, 1, None, dt.datetime(2026, 1, 1))


def test_workspaces_decline_against_their_trailing_mean(spark):
    usage = spark.createDataFrame([usage_row(D(2025, m, 3), users) for m, users in ((1, 100), (2, 100), (3, 40))], DAILY_PRODUCT_USAGE)
    got = rollups.usage_health_by_workspace(usage, spark.createDataFrame([], CUSTOMERS)).orderBy("metric_month").collect()
    assert [(r.users_ratio_vs_trailing_3m, r.adoption_ratio_vs_trailing_3m, r.declining) for r in got] == [(1.0, None, False), (1.0, None, False), (0.5, None, True)]


def test_all_but_one_of_identical_usage_rows_are_duplicates(spark, monkeypatch):
    monkeypatch.setattr(quality, "COPIES_AT_ONCE", 2)
    usage = spark.createDataFrame([usage_row(D(2025, 1, 3), 5)] * 5 + [usage_row(D(2025, 1, 3), 6)], DAILY_PRODUCT_USAGE)
    customers = spark.createDataFrame([("a",) + (None,) * 11], CUSTOMERS)
    got = quality.usage_validation(usage, customers).groupBy("active_users", "rule").count().collect()
    assert sorted((r.active_users, r.rule or "", r["count"]) for r in got) == [(5, "", 1), (5, "duplicate", 4), (6, "", 1)]


def test_a_long_csv_export_comes_in_several_files(spark, out_dir, monkeypatch):
    monkeypatch.setattr(writers, "CSV_RECORDS_PER_FILE", 10)
    rows = spark.range(0, 35, 1, 1)
    back = export_csv(rows, f"{out_dir}/rows.csv")
    assert len(back.inputFiles()) == 4
    assert sorted(r.id for r in back.collect()) == list(range(35))


def test_every_value_survives_csv(spark, out_dir):
    names = [None, "", " padded ", 'a "quoted", name', "two\nlines", "line\r\nend", "\\", "\\N", "名前", "#1", '"', "\t"]
    rows = [(str(i), name) + (None,) * 10 for i, name in enumerate(names)]
    df = spark.createDataFrame(rows, CUSTOMERS)
    export_csv(df.select(*reversed(df.columns)), f"{out_dir}/customers.csv")
    back = read_source(spark, out_dir, "customers", "csv")
    assert sorted(tuple(r) for r in back.select("customer_id", "company_name").fillna("<null>").collect()) == sorted(
        (str(i), "<null>" if name is None else name) for i, name in enumerate(names))
