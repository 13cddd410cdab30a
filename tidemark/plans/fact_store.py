"""The stored customer-month fact: built once for each version of its sources, read by every result query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import fact as fact_ops
from tidemark.plans import releases
from tidemark.sources.readers import SourceError, read_sources
from tidemark.sources.schemas import CORE_SOURCES
from tidemark.sources.writers import write_table

TABLE = "customer_monthly_metrics"
#: Goes up when the same sources give another fact, so stored facts of earlier versions are built anew.
FACT_FORMAT = 1


def fact_of(sources: dict[str, DataFrame]) -> DataFrame:
    """The fact over the five core feeds, not yet computed."""
    return fact_ops.customer_monthly_metrics(*[sources[name] for name in CORE_SOURCES])


def fact_version(spark: SparkSession, source_dir: str) -> str:
    return f"{FACT_FORMAT}-{releases.source_version(spark, source_dir, CORE_SOURCES)}"


def repeated_ids(dimension: DataFrame) -> DataFrame:
    """The customer ids that a table meant to hold one row per customer holds more than once."""
    return dimension.where(F.col("customer_id").isNotNull()).groupBy("customer_id").count().where("count > 1").select("customer_id")


def write_fact(sources: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write the fact into a release folder, partitioned by month; return it as stored."""
    write_table(fact_of(sources), f"{folder}/{TABLE}", partition_by=["metric_month"])
    return read_fact(next(iter(sources.values())).sparkSession, folder)


def read_fact(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(fact_ops.FACT_SCHEMA).parquet(f"{folder}/{TABLE}").select(*fact_ops.FACT_COLUMNS)


def current_fact(spark: SparkSession, source_dir: str, root: str) -> releases.Release:
    """The release below ``root`` that holds the fact of the sources as they are now.

    While no source file has changed, that is the current one, and no source row is read.
    Otherwise the fact is built and replaces it.  A customer with several rows in
    ``customers`` or ``subscriptions`` would multiply its months, so that is an error.
    """
    version = fact_version(spark, source_dir)
    release = releases.current(spark, root)
    if release is not None and release.built_from == version:
        return release
    sources = read_sources(spark, source_dir, CORE_SOURCES)
    for name in ("customers", "subscriptions"):
        repeated = [r.customer_id for r in repeated_ids(sources[name]).limit(3).collect()]
        if repeated:
            raise SourceError(f"source {name!r} must have one row per customer, but repeats {', '.join(repeated)}")
    folder = releases.new_folder(root)
    write_fact(sources, folder)
    return releases.make_current(spark, root, folder, version)
