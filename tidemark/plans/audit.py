"""Publish the customer-month fact only if it passes an audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import fact_store, releases
from tidemark.sources.readers import read_sources
from tidemark.sources.schemas import CORE_SOURCES

#: Checks that keep a fact from being published.
BLOCKING = ("repeated_customer", "repeated_subscription", "empty_fact", "missing_month")


def fact_violations(fact: DataFrame, customers: DataFrame, subscriptions: DataFrame) -> dict[str, int]:
    """Count what breaks each rule of a publishable fact.

    Repeated ids count once each, missing months are those between the first and the last
    month of the fact, and the other checks count its rows.
    """
    months = F.months_between(F.max("metric_month"), F.min("metric_month")).cast("long") + 1 - F.count_distinct("metric_month")
    found = fact.agg(
        F.when(F.count("*") == 0, 1).otherwise(0).alias("empty_fact"),
        F.coalesce(months, F.lit(0)).alias("missing_month"),
        F.count_if(F.col("ending_mrr") < 0).alias("negative_mrr"),
        F.count_if((F.col("feature_adoption_avg") < 0) | (F.col("feature_adoption_avg") > 1)).alias("adoption_out_of_range"),
    ).first().asDict()
    return {
        "repeated_customer": fact_store.repeated_ids(customers).count(),
        "repeated_subscription": fact_store.repeated_ids(subscriptions).count(),
        **found,
        "unknown_customer": fact.join(customers.select("customer_id"), "customer_id", "left_anti").count(),
    }


def publish_audited(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Build the fact apart from the published one, audit it, and publish it if no blocking check fails.

    Returns each check with its violations and whether the fact was published.  Readers find
    the earlier fact until the new one replaces it as a whole.
    """
    version = fact_store.fact_version(spark, source_dir)
    sources = read_sources(spark, source_dir, CORE_SOURCES)
    folder = releases.new_folder(root)
    found = fact_violations(fact_store.write_fact(sources, folder), sources["customers"], sources["subscriptions"])
    published = not any(found[check] for check in BLOCKING)
    if published:
        releases.make_current(spark, root, folder, version)
    rows = [(check, check in BLOCKING, n, published) for check, n in found.items()]
    return spark.createDataFrame(rows, "check_name string, blocking boolean, violations long, published boolean")
