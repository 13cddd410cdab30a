"""Runnable jobs: one function per published query, each taking (spark, source_dir).

``source_dir`` holds the raw tables as ``<name>.parquet``.  Jobs on the customer-month fact
read it from storage; it is built when first needed and again after a source has changed.
Jobs that publish a table return it as stored, and replace its earlier version in one step.
Both are kept below :func:`tidemark.session.default_output_dir` (inside the cluster's
shared checkpoint folder) unless an ``output_dir`` is given.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tidemark.config import DEFAULT_AS_OF
from tidemark.operators import analysis, cohorts, fact as fact_ops, history, lifecycle, movements, outlook, quality, reporting, revenue, risk, rollups, segments
from tidemark.operators.catalogue import read_catalogue
from tidemark.plans import audit, catalog, dashboard, deliveries, fact_store, incremental, refresh, releases
from tidemark.plans.catalog import run_sql
from tidemark.session import default_output_dir, ensure_checkpoint_dir
from tidemark.sources.readers import read_source, read_sources
from tidemark.sources.schemas import CORE_SOURCES
from tidemark.sources.writers import write_all


def _out(spark: SparkSession, source_dir: str, output_dir: str | None) -> str:
    ensure_checkpoint_dir(spark)
    return (output_dir or default_output_dir(spark, source_dir)).rstrip("/")


def _fingerprint(parts) -> str:
    """Short stable tag of what stored state depends on, so a change starts fresh state."""
    return hashlib.sha1("|".join(map(str, parts)).encode()).hexdigest()[:10]


def _model_root(spark: SparkSession, source_dir: str, output_dir: str | None) -> str:
    from tidemark.operators.models import CHURN_FEATURES

    return f"{_out(spark, source_dir, output_dir)}/churn_model-{_fingerprint(CHURN_FEATURES)}"


def _save_model(spark: SparkSession, model, root: str) -> None:
    folder = releases.new_folder(root)
    model.write().save(f"{folder}/model")
    releases.make_current(spark, root, folder)


def build_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scored customer-month fact over the five core feeds (lazy, unpublished)."""
    return fact_store.fact_of(read_sources(spark, source_dir, CORE_SOURCES))


def _fact_root(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> str:
    return f"{_out(spark, source_dir, output_dir)}/fact"


def _fact(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """The stored fact of the sources as they are now."""
    return fact_store.read_fact(spark, fact_store.current_fact(spark, source_dir, _fact_root(spark, source_dir, output_dir)).folder)


def _kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.monthly_kpis(_fact(spark, source_dir))


def _segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return segments.segment_summary(_fact(spark, source_dir))


def _anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.revenue_anomalies(_kpis(spark, source_dir))


def _cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.cohort_retention(_fact(spark, source_dir))


def _watchlist(spark: SparkSession, source_dir: str) -> DataFrame:
    return risk.churn_risk_watchlist(_fact(spark, source_dir))


# -- customer-month rollups -------------------------------------------------------------


def monthly_billing(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.monthly_billing(read_source(spark, source_dir, "billing_events"))


def monthly_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.monthly_usage(read_source(spark, source_dir, "daily_product_usage"))


def usage_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.usage_trend(rollups.monthly_usage(read_source(spark, source_dir, "daily_product_usage")))


def monthly_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.monthly_tickets(read_source(spark, source_dir, "support_tickets"))


def workspace_usage_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.workspace_usage_rollup(read_source(spark, source_dir, "daily_product_usage"))


def customer_monthly_metrics(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """The published fact, partitioned by month; built anew if a source has changed."""
    return _fact(spark, source_dir, output_dir)


def risk_score(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact_ops.risk_scores(_fact(spark, source_dir))


def risk_band(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact_ops.risk_bands(_fact(spark, source_dir))


# -- revenue, retention and risk tables -------------------------------------------------------


def monthly_kpis(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    return releases.replace_table(_kpis(spark, source_dir), f"{_out(spark, source_dir, output_dir)}/monthly_kpis")


def mrr_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.mrr_bridge(_fact(spark, source_dir))


def mrr_bridge_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.mrr_bridge(_fact(spark, source_dir), by=["company_segment"])


def cohort_retention(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    return releases.replace_table(_cohorts(spark, source_dir), f"{_out(spark, source_dir, output_dir)}/cohort_retention")


def cohort_retention_by_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.cohort_retention(_fact(spark, source_dir), by=["initial_plan"])


def segment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return _segments(spark, source_dir)


def segment_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return segments.segment_history(_fact(spark, source_dir))


def churn_risk_watchlist(spark: SparkSession, source_dir: str) -> DataFrame:
    return _watchlist(spark, source_dir)


def revenue_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return _anomalies(spark, source_dir)


def high_risk_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_sql(spark, catalog.HIGH_RISK_ACCOUNTS, customer_monthly_metrics=_fact(spark, source_dir))


def monthly_plan_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Define the saved view ``monthly_plan_mix`` over the fact and return it."""
    run_sql(spark, catalog.MONTHLY_PLAN_MIX, customer_monthly_metrics=_fact(spark, source_dir)).createOrReplaceTempView(
        "monthly_plan_mix"
    )
    return spark.table("monthly_plan_mix")


def regional_health_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Define the saved view ``regional_health_summary`` over the fact and return it."""
    run_sql(
        spark, catalog.REGIONAL_HEALTH_SUMMARY, customer_monthly_metrics=_fact(spark, source_dir)
    ).createOrReplaceTempView("regional_health_summary")
    return spark.table("regional_health_summary")


def plan_mix_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_sql(spark, catalog.PLAN_MIX_LISTING, customer_monthly_metrics=_fact(spark, source_dir))


def regional_health_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_sql(spark, catalog.REGIONAL_HEALTH_LISTING, customer_monthly_metrics=_fact(spark, source_dir))


# -- publishing --------------------------------------------------------------------------------


def source_load(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    return refresh.source_load(spark, source_dir, f"{_out(spark, source_dir, output_dir)}/sources")


def analytics_refresh(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    return refresh.analytics_refresh(
        spark, source_dir, _fact_root(spark, source_dir, output_dir), f"{_out(spark, source_dir, output_dir)}/refresh")


def sql_catalog_publish(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    return refresh.sql_catalog_publish(
        spark, source_dir, _fact_root(spark, source_dir, output_dir), f"{_out(spark, source_dir, output_dir)}/catalogue")


def analytics_report(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    return refresh.analytics_report(spark, _fact(spark, source_dir, output_dir), f"{_out(spark, source_dir, output_dir)}/report")


def dashboard_refresh(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Bring the stored dashboard tables up to date if a source has changed; list them with their rows."""
    return dashboard.refresh(
        spark, source_dir, _fact_root(spark, source_dir, output_dir), f"{_out(spark, source_dir, output_dir)}/dashboard")


def audited_publish(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish a new fact only if it passes its audit; list the checks."""
    return audit.publish_audited(spark, source_dir, _fact_root(spark, source_dir, output_dir))


def latest_customer_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return risk.latest_customer_snapshot(_fact(spark, source_dir))


def churned_accounts_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    return risk.churned_accounts_listing(_fact(spark, source_dir))


def risk_band_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    return risk.risk_band_transitions(_fact(spark, source_dir))


def risk_band_steady_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return risk.risk_band_steady_state(_fact(spark, source_dir))


# -- report and dashboard queries ---------------------------------------------------------------


def latest_kpi_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_sql(spark, catalog.LATEST_KPI_SNAPSHOT, monthly_kpis=_kpis(spark, source_dir))


def kpi_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    return reporting.kpi_trends(_kpis(spark, source_dir))


def kpi_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return reporting.kpi_scorecard(_kpis(spark, source_dir))


def cohort_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_sql(spark, catalog.COHORT_LISTING, cohort_retention=_cohorts(spark, source_dir))


def cohort_matrix(spark: SparkSession, source_dir: str, max_tenure: int = 41) -> DataFrame:
    return cohorts.cohort_matrix(_cohorts(spark, source_dir), max_tenure)


def top_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return segments.top_region(_segments(spark, source_dir))


def top_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    return segments.top_plan(_segments(spark, source_dir))


def segment_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return segments.segment_values(_segments(spark, source_dir))


def segment_slice(spark: SparkSession, source_dir: str, region: str = "All", plan: str = "All") -> DataFrame:
    return segments.segment_slice(_segments(spark, source_dir), region, plan)


def executive_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    seg = _segments(spark, source_dir)
    return reporting.executive_summary(_kpis(spark, source_dir), segments.top_region(seg), segments.top_plan(seg))


def anomaly_digest(spark: SparkSession, source_dir: str) -> DataFrame:
    return reporting.anomaly_digest(_anomalies(spark, source_dir))


def anomaly_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    return reporting.anomaly_listing(_anomalies(spark, source_dir))


def risk_digest(spark: SparkSession, source_dir: str) -> DataFrame:
    return reporting.risk_digest(_watchlist(spark, source_dir))


# -- subscription lifecycle -----------------------------------------------------------------------


def _catalogue(spark: SparkSession, source_dir: str):
    return read_catalogue(read_source(spark, source_dir, "plans"))


def _lifecycle(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return lifecycle.subscription_lifecycle(read_source(spark, source_dir, "contracts"), _catalogue(spark, source_dir), as_of)


def customer_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    src = read_sources(spark, source_dir, ["customers", "subscriptions"])
    return lifecycle.customer_profile(src["customers"], src["subscriptions"])


def subscription_lifecycle(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _lifecycle(spark, source_dir, as_of)


def subscription_months(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return lifecycle.subscription_months(read_source(spark, source_dir, "subscriptions"), as_of)


def plan_schedule(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return lifecycle.plan_schedule(read_source(spark, source_dir, "subscriptions"), _catalogue(spark, source_dir), as_of)


def subscription_days(
    spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, from_date="2023-01-01", to_date=None
) -> DataFrame:
    src = read_sources(spark, source_dir, ["subscriptions", "customers"])
    return lifecycle.subscription_days(
        src["subscriptions"], src["customers"], _catalogue(spark, source_dir), as_of, from_date, to_date
    )


def billing_ledger(spark: SparkSession, source_dir: str, output_dir: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Build the expected ledger and publish it in the billing-events layout."""
    src = read_sources(spark, source_dir, ["subscriptions", "payment_attempts"])
    ledger = lifecycle.billing_ledger(src["subscriptions"], _catalogue(spark, source_dir), src["payment_attempts"], as_of)
    return releases.replace_table(ledger, f"{_out(spark, source_dir, output_dir)}/billing_ledger")


def subscription_upsert(spark: SparkSession, source_dir: str, output_dir: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Merge contract-derived state into the published subscriptions table.

    The target is the published table when one exists, with the raw subscriptions that
    it lacks, else the raw subscriptions.
    """
    root = f"{_out(spark, source_dir, output_dir)}/subscriptions"
    src = read_sources(spark, source_dir, ["subscriptions", "customers"])
    target, published = src["subscriptions"], releases.read_table(spark, root)
    if published is not None:
        added = target.join(published.select("customer_id"), "customer_id", "left_anti")
        target = published.unionByName(added.select(*lifecycle.SUBSCRIPTION_COLUMNS))
    merged = lifecycle.subscription_upsert(target, src["customers"], _lifecycle(spark, source_dir, as_of))
    return releases.replace_table(merged.select(*lifecycle.SUBSCRIPTION_COLUMNS), root)


def contract_subscription_drift(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return lifecycle.contract_subscription_drift(
        _lifecycle(spark, source_dir, as_of), read_source(spark, source_dir, "subscriptions")
    )


def plan_migration_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return lifecycle.plan_migration_matrix(read_source(spark, source_dir, "subscriptions"), _catalogue(spark, source_dir))


# -- data quality -------------------------------------------------------------------------------


def billing_event_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.billing_event_dedup(read_source(spark, source_dir, "billing_events"))


def _validated(spark, source_dir, output_dir, name, validate, source):
    """Run a validation, publish clean and quarantined rows and the per-rule counts."""
    src = read_sources(spark, source_dir, [source, "customers"])
    root = f"{_out(spark, source_dir, output_dir)}/{name}_validation"
    folder = releases.new_folder(root)
    write_all({"checked": validate(src[source], src["customers"])}, folder)
    checked = spark.read.parquet(f"{folder}/checked")
    write_all({
        "clean": checked.where("rule IS NULL").drop("rule"), "quarantine": checked.where("rule IS NOT NULL"),
        "rule_counts": quality.rule_counts(checked)}, folder)
    releases.make_current(spark, root, folder)
    return checked


def billing_validation(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    return _validated(spark, source_dir, output_dir, "billing_events", quality.billing_validation, "billing_events")


def usage_validation(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    return _validated(spark, source_dir, output_dir, "daily_product_usage", quality.usage_validation, "daily_product_usage")


def source_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.source_quality_report(read_sources(spark, source_dir, CORE_SOURCES))


def orphan_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    src = read_sources(spark, source_dir, ["billing_events", "daily_product_usage", "support_tickets", "customers"])
    return quality.orphan_accounts(
        src["billing_events"], src["daily_product_usage"], src["support_tickets"], src["customers"]
    )


def late_arrivals_report(spark: SparkSession, source_dir: str, allowed_delay_days: int = 7) -> DataFrame:
    src = read_sources(spark, source_dir, ["billing_events", "daily_product_usage"])
    return quality.late_arrivals_report(src["billing_events"], src["daily_product_usage"], allowed_delay_days)


def late_data_restatement(spark: SparkSession, source_dir: str, cutoff="2026-01-01 00:00:00") -> DataFrame:
    return quality.late_data_restatement(read_source(spark, source_dir, "billing_events"), cutoff)


def payment_outcome_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    src = read_sources(spark, source_dir, ["billing_events", "payment_attempts"])
    return quality.payment_outcome_reconciliation(src["billing_events"], src["payment_attempts"])


# -- operational analyses -----------------------------------------------------------------------


def payment_failure_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.payment_failure_rates(read_source(spark, source_dir, "billing_events"))


def customer_lifetime_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.customer_lifetime_revenue(rollups.monthly_billing(read_source(spark, source_dir, "billing_events")))


def dunning_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.dunning_recovery(rollups.monthly_billing(read_source(spark, source_dir, "billing_events")))


def usage_weekday_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    src = read_sources(spark, source_dir, ["daily_product_usage", "customers"])
    return analysis.usage_weekday_profile(src["daily_product_usage"], src["customers"])


def ticket_mix_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.ticket_mix_monthly(read_source(spark, source_dir, "support_tickets"))


def approx_monthly_active_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.approx_monthly_active_accounts(read_source(spark, source_dir, "daily_product_usage"))


def approx_usage_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.approx_usage_percentiles(read_source(spark, source_dir, "daily_product_usage"))


def approx_top_api_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.top_api_accounts(read_source(spark, source_dir, "daily_product_usage"))


def incremental_fact_refresh(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, cuts=None
) -> DataFrame:
    """Refresh the stored fact at each cut in turn; return it after the last cut.

    By default the cuts lie 180 and 30 days before the latest arrival and at it, so
    the final stored fact covers every row.  State is kept below the output folder,
    so a stopped run resumes where it left off.  Each refresh also brings the result
    tables up to date, recomputing only the months and cohorts it changed.  A cut that
    was reached before is refreshed again only for customers whose attributes changed.
    """
    sources = read_sources(spark, source_dir, CORE_SOURCES)
    root = f"{_out(spark, source_dir, output_dir)}/incremental-{_fingerprint([incremental.STATE_FORMAT, *fact_ops.FACT_COLUMNS])}"
    state = incremental.state_folder(spark, source_dir, root)
    for cut in cuts if cuts is not None else incremental.default_cuts(sources):
        incremental.refresh(spark, sources, state, cut)
    return spark.read.parquet(f"{state}/customer_monthly_metrics").select(*fact_ops.FACT_COLUMNS)


# -- history and revenue movements ---------------------------------------------------------------


def _state_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.subscription_state_history(read_source(spark, source_dir, "subscription_history"))


def subscription_state_history(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish the dated periods of each customer's subscription state."""
    return releases.replace_table(_state_history(spark, source_dir), f"{_out(spark, source_dir, output_dir)}/subscription_state_history")


def point_in_time_customer_metrics(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish the fact with each month's subscription state as it was then."""
    then = history.point_in_time_metrics(_fact(spark, source_dir), _state_history(spark, source_dir))
    return releases.replace_table(then, f"{_out(spark, source_dir, output_dir)}/point_in_time_customer_metrics", ["metric_month"])


def revenue_leakage_audit(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    src = read_sources(spark, source_dir, ["subscriptions", "plans"])
    return movements.revenue_leakage(
        plan_schedule(spark, source_dir, as_of), src["subscriptions"], src["plans"], billing_event_dedup(spark, source_dir))


def expansion_by_plan_move(spark: SparkSession, source_dir: str) -> DataFrame:
    return movements.expansion_by_plan_move(billing_event_dedup(spark, source_dir), read_source(spark, source_dir, "plans"))


def cohort_revenue_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return movements.cohort_revenue_retention(_fact(spark, source_dir))


def risk_signal_backtest(spark: SparkSession, source_dir: str, horizon_months: int = 3) -> DataFrame:
    return movements.risk_signal_backtest(_fact(spark, source_dir), horizon_months)


def usage_health_by_workspace(spark: SparkSession, source_dir: str) -> DataFrame:
    src = read_sources(spark, source_dir, ["daily_product_usage", "customers"])
    return rollups.usage_health_by_workspace(src["daily_product_usage"], src["customers"])


def clean_kpi_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly KPIs from the feeds as delivered beside those from their valid rows."""
    src = read_sources(spark, source_dir, CORE_SOURCES)
    customers = src["customers"]
    billing = quality.billing_validation(src["billing_events"], customers).where("rule IS NULL").drop("rule")
    usage = quality.usage_validation(src["daily_product_usage"], customers).where("rule IS NULL").drop("rule")
    clean = fact_ops.customer_monthly_metrics(customers, src["subscriptions"], billing, usage, src["support_tickets"])
    return movements.kpi_restatement(_kpis(spark, source_dir), revenue.monthly_kpis(clean))


def csv_analytics_build(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build the result tables from ``<name>.csv`` files and export them as CSV with the report."""
    return refresh.csv_analytics_build(spark, source_dir, f"{_out(spark, source_dir, output_dir)}/csv_exports")


def csv_delivery_load(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load ``<name>.csv`` deliveries into typed tables that the other jobs read; count records by outcome."""
    return deliveries.load(spark, source_dir, f"{_out(spark, source_dir, output_dir)}/deliveries")


# -- outlook -------------------------------------------------------------------------------------


def revenue_anomaly_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    return movements.revenue_anomaly_drivers(_fact(spark, source_dir), _anomalies(spark, source_dir))


def renewal_outlook(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, horizon_months: int = 3) -> DataFrame:
    return outlook.renewal_outlook(read_source(spark, source_dir, "contracts"), _fact(spark, source_dir), as_of, horizon_months)


def customer_lifetime_value(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, horizon_months: int = 24) -> DataFrame:
    return outlook.customer_lifetime_value(read_source(spark, source_dir, "subscriptions"), _fact(spark, source_dir), as_of, horizon_months)


def usage_decline_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    src = read_sources(spark, source_dir, ["daily_product_usage", "subscriptions"])
    return outlook.usage_decline_episodes(src["daily_product_usage"], src["subscriptions"])


# -- predictive jobs ---------------------------------------------------------------------------


def churn_model_training(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Train the churn classifier, save it and return its held-out quality metrics."""
    from tidemark.operators import models

    fact = _fact(spark, source_dir)
    model, metrics = models.train_churn_model(fact)
    _save_model(spark, model, _model_root(spark, source_dir, output_dir))
    return metrics


def churn_propensity_scoring(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Score latest-month accounts with the saved churn model (trained first if absent)."""
    from pyspark.ml import PipelineModel

    from tidemark.operators import models

    root = _model_root(spark, source_dir, output_dir)
    fact = _fact(spark, source_dir, output_dir)
    saved = releases.current(spark, root)
    if saved is None:
        model, _ = models.train_churn_model(fact)
        _save_model(spark, model, root)
    else:
        model = PipelineModel.load(f"{saved.folder}/model")
    return models.score_latest(fact, model)


def customer_usage_clusters(spark: SparkSession, source_dir: str, k: int = 4) -> DataFrame:
    """Behaviour segments of customers and the profile of each."""
    from tidemark.operators import models

    _, profile = models.customer_usage_clusters(_fact(spark, source_dir), k)
    return profile


def mrr_forecast(spark: SparkSession, source_dir: str, horizon: int = 6) -> DataFrame:
    """Linear-trend forecast of MRR and active accounts for the coming months."""
    from tidemark.operators import models

    return models.linear_trend_forecast(_kpis(spark, source_dir), horizon)

