"""Restartable incremental maintenance of the stored customer-month fact.

Rows become available when they arrive: billing and usage at ``received_at``,
tickets at ``opened_at``; customers and subscriptions are current.  The state folder
keeps, per feed, the mergeable partial rollups (decimal sums and counts, the last
event's ordering key and values), a digest of each customer's attributes, and the fact
itself, partitioned by month.  Applying a delta of newly arrived rows:

1. adds the partial rollups of the new rows under the delta's version (cut time or
   micro-batch), so it writes in proportion to the new rows; a rerun replaces its own
   version, so no row counts twice.  Reads merge the versions; when there are many, the
   finished ones are folded into one;
2. rebuilds the fact rows of every customer that the new rows mention or whose attributes
   changed, from their stored partials (not their raw history), because a late usage
   row also moves the trailing ratio of later months;
3. compares the rebuilt rows with the stored ones, records which months and signup
   cohorts changed, and replaces only the month partitions where a row changed;
4. refreshes the result tables from the stored fact, recomputing only the changed
   months' KPI aggregates and the changed cohorts.
"""

from __future__ import annotations

import datetime as dt
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import fact as fact_ops
from tidemark.operators import rollups
from tidemark.plans import releases
from tidemark.sources.writers import stored_table, write_table

ARRIVAL = {"billing_events": "received_at", "daily_product_usage": "received_at", "support_tickets": "opened_at"}

PARTIALS = {
    "billing_events": (rollups.billing_partials, rollups.merge_billing, rollups.finalize_billing),
    "daily_product_usage": (rollups.usage_partials, rollups.merge_usage, rollups.finalize_usage),
    "support_tickets": (rollups.ticket_partials, rollups.merge_tickets, rollups.finalize_tickets),
}

EPOCH = dt.datetime(1970, 1, 1)

# Layout of the state folder; part of the folder name, so a new layout starts fresh state.
STATE_FORMAT = 6

# Partial rollups are partitioned by a hash bucket of the customer, because they are
# only read for the customers a delta touches.
BUCKETS = 64

# With more versions of partial rollups than this, the finished ones are folded into one.
MOST_VERSIONS = 48
FOLDED = -1


def bucket_of(customer_id: F.Column) -> F.Column:
    return F.pmod(F.xxhash64(customer_id), F.lit(BUCKETS)).cast("int")


def _buckets(customers: DataFrame) -> list[int]:
    """The buckets of ``customers``: at most ``BUCKETS`` integers, so safe to collect."""
    return sorted(r[0] for r in customers.select(bucket_of(F.col("customer_id")).alias("b")).distinct().collect())


def _ts(value) -> F.Column:
    return F.lit(value).cast("timestamp_ntz")


def cut_version(cut: dt.datetime) -> int:
    """A cut time as an increasing integer version (microseconds since 1970)."""
    return (cut - EPOCH) // dt.timedelta(microseconds=1)


def _latest_cut(spark: SparkSession, path: str):
    cuts = stored_table(spark, path)
    return None if cuts is None else cuts.agg(F.max("cut").alias("cut")).first()["cut"]


def _record_cut(spark: SparkSession, path: str, cut: dt.datetime) -> None:
    spark.createDataFrame([(cut,)], "cut timestamp_ntz").write.mode("append").parquet(path)


def reached_cut(spark: SparkSession, state_dir: str):
    """The latest cut time a refresh has completed, or None."""
    return _latest_cut(spark, f"{state_dir}/progress")


def add_partials(spark: SparkSession, state_dir: str, feed: str, rows: DataFrame, version: int) -> None:
    """Store the partial rollups of ``rows`` as ``version``, in place of an earlier attempt at it."""
    partial, merge, _ = PARTIALS[feed]
    root = f"{state_dir}/partials/{feed}"
    release = releases.current(spark, root) or releases.make_current(spark, root, releases.new_folder(root))
    stored = stored_table(spark, release.folder)
    if stored is not None:
        versions = {int(re.search(r"/version=(-?\d+)/", file)[1]) for file in stored.inputFiles()}
        if len(versions) > MOST_VERSIONS:
            folder = releases.new_folder(root)
            finished = merge(stored.where(F.col("version") < version).drop("version", "bucket"))
            _write_version(finished, folder, FOLDED)
            release = releases.make_current(spark, root, folder)
    _write_version(partial(rows), release.folder, version)


def _write_version(partials: DataFrame, folder: str, version: int) -> None:
    write_table(partials.withColumn("bucket", bucket_of(F.col("customer_id"))), f"{folder}/version={version}", partition_by=["bucket"])


def read_partials(spark: SparkSession, state_dir: str, feed: str) -> DataFrame:
    """All versions of a feed's partial rollups, with their ``bucket``."""
    release = releases.current(spark, f"{state_dir}/partials/{feed}")
    stored = stored_table(spark, release.folder) if release else None
    if stored is None:
        return PARTIALS[feed][0](spark.createDataFrame([], _feed_schema(feed))).withColumn("bucket", F.lit(0))
    return stored.drop("version")


def rebuild_customers(
    spark: SparkSession, state_dir: str, affected: DataFrame, customers: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """The fact rows of the ``affected`` customers, from their stored partials.

    Only the affected customers' buckets are read (partition pruning on a literal list).
    """
    buckets = _buckets(affected)
    rolled = {}
    for feed, (_, merge, finalize) in PARTIALS.items():
        parts = read_partials(spark, state_dir, feed).where(F.col("bucket").isin(buckets)).drop("bucket")
        rolled[feed] = finalize(merge(parts.join(affected, "customer_id", "left_semi")))
    return fact_ops.assemble_fact(
        rolled["billing_events"], rollups.usage_trend(rolled["daily_product_usage"]), rolled["support_tickets"], customers, subscriptions)


def attribute_digests(customers: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """A digest of what the fact takes from each row of the two tables; nulls count too."""
    parts = []
    for name, table, columns in (("customers", customers, fact_ops.CUSTOMER_ATTRIBUTES), ("subscriptions", subscriptions, ("status", "health_band"))):
        digest = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
        parts.append(table.select("customer_id", F.lit(name).alias("source"), digest.alias("digest")))
    return parts[0].unionByName(parts[1]).where(F.col("customer_id").isNotNull())


def changed_customers(stored: DataFrame | None, digests: DataFrame) -> DataFrame:
    """Customers with a row that is new, changed or gone since the digests were stored."""
    if stored is None:
        return digests.select("customer_id").limit(0)
    return digests.subtract(stored).unionByName(stored.subtract(digests)).select("customer_id")


def _feed_schema(feed: str):
    from tidemark.sources.schemas import SOURCE_SCHEMAS

    return SOURCE_SCHEMAS[feed]


def changed_rows(stored: DataFrame, recomputed: DataFrame, affected: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``recomputed`` that are new or differ from the stored fact, and the keys
    of stored rows of affected customers that no longer exist."""
    current = stored.join(affected, "customer_id", "left_semi").select(*fact_ops.FACT_COLUMNS)
    fresh = recomputed.select(*fact_ops.FACT_COLUMNS)
    changed = fresh.subtract(current)
    removed = current.select(*rollups.KEY).subtract(fresh.select(*rollups.KEY))
    return changed, removed


def merge_changes(stored: DataFrame, changed: DataFrame, removed: DataFrame) -> DataFrame:
    """New content of the fact's month partitions where a row changed.

    A late row for an account with a long history changes only a few of its months
    (the month itself and the trailing ratio of the next two), so only those month
    partitions are rewritten, not every month the account ever billed in.
    """
    touched = changed.select("metric_month").unionByName(removed.select("metric_month")).distinct()
    replaced = changed.select(*rollups.KEY).unionByName(removed)
    kept = stored.join(touched, "metric_month", "left_semi").join(replaced, rollups.KEY, "left_anti")
    return kept.select(*fact_ops.FACT_COLUMNS).unionByName(changed)


def apply_delta(
    spark: SparkSession,
    state_dir: str,
    new_rows: dict[str, DataFrame],
    version: int,
    customers: DataFrame,
    subscriptions: DataFrame,
    changed: DataFrame | None = None,
) -> DataFrame:
    """Fold newly arrived rows into the stored partials and fact; return affected customers.

    ``changed`` adds customers whose attributes changed.  Safe to rerun with the same rows
    and version after a stop at any point.
    """
    ids = [df.select("customer_id").where(F.col("customer_id").isNotNull()) for df in new_rows.values()]
    affected = reduce(DataFrame.unionByName, ids + ([changed] if changed is not None else [])).distinct().checkpoint()
    for feed in PARTIALS:
        rows = new_rows.get(feed)
        if rows is not None and not rows.isEmpty():
            add_partials(spark, state_dir, feed, rows, version)
    recomputed = rebuild_customers(spark, state_dir, affected, customers, subscriptions)
    fact_path = f"{state_dir}/customer_monthly_metrics"
    stored = stored_table(spark, fact_path)
    if stored is None:
        write_table(recomputed, fact_path, partition_by=["metric_month"])
    else:
        stored = stored.select(*fact_ops.FACT_COLUMNS)
        changed, removed = changed_rows(stored, recomputed, affected)
        changed, removed = changed.checkpoint(), removed.checkpoint()
        record_changes(spark, state_dir, version, stored, changed, removed)
        if not (changed.isEmpty() and removed.isEmpty()):
            merged = merge_changes(stored, changed, removed).checkpoint()
            write_table(merged, fact_path, partition_by=["metric_month"], replace_partitions_only=True)
    return affected


def record_changes(spark, state_dir: str, version: int, stored: DataFrame, changed: DataFrame, removed: DataFrame) -> None:
    """Persist which fact months and signup cohorts a delta changes, before the fact moves.

    A rerun after the fact was already rewritten finds no differences, so it keeps
    the record of the first attempt; the result tables are then refreshed from it.
    """
    path = f"{state_dir}/changes/version={version}"
    if stored_table(spark, path) is not None:
        return
    keys = changed.select(*rollups.KEY).unionByName(removed)
    old = stored.join(keys, rollups.KEY, "left_semi")
    months = changed.select("metric_month").unionByName(removed.select("metric_month"))
    cohorts = changed.select("signup_month").unionByName(old.select("signup_month"))
    record = months.select(F.lit("metric_month").alias("kind"), F.col("metric_month").alias("month")).unionByName(
        cohorts.select(F.lit("signup_month").alias("kind"), F.col("signup_month").alias("month"))
    ).distinct()
    record.write.mode("overwrite").parquet(path)


def _changed_months(spark, state_dir: str, version: int) -> dict[str, list] | None:
    record = stored_table(spark, f"{state_dir}/changes/version={version}")
    if record is None:
        return None
    out = {"metric_month": [], "signup_month": []}
    for r in record.collect():  # at most two rows per calendar month of history
        out[r["kind"]].append(r["month"])
    return out


def refresh_results(spark: SparkSession, state_dir: str, version: int | None) -> None:
    """Bring the result tables in line with the stored fact.

    With a change record for ``version``, only the changed months' KPI aggregates and
    the changed signup cohorts are recomputed (each from the stored fact, so a rerun
    gives the same tables); without one, everything is rebuilt.  Latest-month tables
    read only the latest month's partition.
    """
    from tidemark.operators import cohorts, revenue, risk, segments

    fact = stored_table(spark, f"{state_dir}/customer_monthly_metrics").select(*fact_ops.FACT_COLUMNS)
    out = f"{state_dir}/results"
    changes = _changed_months(spark, state_dir, version) if version is not None else None
    aggs = stored_table(spark, f"{out}/kpi_month_aggregates")
    counts = stored_table(spark, f"{out}/cohort_counts")
    if changes is None or aggs is None or counts is None:
        aggs = revenue.kpi_month_aggregates(fact)
        counts = cohorts.cohort_counts(fact)
    else:
        months, signups = changes["metric_month"], changes["signup_month"]
        aggs = aggs.where(~F.col("metric_month").isin(months)).unionByName(
            revenue.kpi_month_aggregates(fact.where(F.col("metric_month").isin(months)))
        )
        counts = counts.where(~F.col("signup_month").isin(signups)).unionByName(
            cohorts.cohort_counts(fact.where(F.col("signup_month").isin(signups)))
        )
    write_table(aggs.checkpoint(), f"{out}/kpi_month_aggregates")
    write_table(counts.checkpoint(), f"{out}/cohort_counts")
    kpis = revenue.kpis_from_aggregates(stored_table(spark, f"{out}/kpi_month_aggregates"))
    latest = fact.agg(F.max("metric_month")).first()[0]
    latest_rows = fact.where(F.col("metric_month") == F.lit(latest))
    tables = {
        "monthly_kpis": kpis,
        "cohort_retention": cohorts.cohort_retention_from_counts(stored_table(spark, f"{out}/cohort_counts")),
        "segment_summary": segments.segment_summary(latest_rows),
        "churn_risk_watchlist": risk.churn_risk_watchlist(latest_rows),
        "revenue_anomalies": revenue.revenue_anomalies(kpis),
    }
    for name, df in tables.items():
        write_table(df, f"{out}/{name}")


def state_folder(spark: SparkSession, source_dir: str, root: str) -> str:
    """The state below ``root`` for the feeds in ``source_dir``.

    New files add to it.  Once a file that an earlier refresh has read is replaced or gone, its
    rows can't be taken back out, so a new state begins.
    """
    files = releases.source_files(spark, source_dir, ARRIVAL).checkpoint()
    release = releases.current(spark, root)
    known = stored_table(spark, f"{release.folder}/source_files") if release else None
    if known is None or not known.subtract(files).isEmpty():
        release, known = releases.make_current(spark, root, releases.new_folder(root)), files.limit(0)
    added = files.subtract(known).checkpoint()
    if not added.isEmpty():
        added.write.mode("append").parquet(f"{release.folder}/source_files")
    return release.folder


def refresh(spark: SparkSession, sources: dict[str, DataFrame], state_dir: str, cut: dt.datetime) -> bool:
    """Bring the stored fact to ``cut``; returns False when there was nothing to do.

    Each cut is recorded before anything is written for it.  A refresh that stopped midway
    is first finished at its own cut, so rows it had already merged are not merged again.
    Running the latest cut again brings customers up to date whose attributes changed since.
    """
    previous = reached_cut(spark, state_dir)
    if previous is not None and cut <= previous:
        return cut == previous and _follow_attributes(spark, sources, state_dir, cut)
    started = _latest_cut(spark, f"{state_dir}/started")
    if started is not None and (previous is None or started > previous):
        _advance(spark, sources, state_dir, previous, started)
        previous = started
    if previous is None or cut > previous:
        _record_cut(spark, f"{state_dir}/started", cut)
        _advance(spark, sources, state_dir, previous, cut)
    return True


def _follow_attributes(spark: SparkSession, sources: dict[str, DataFrame], state_dir: str, cut: dt.datetime) -> bool:
    digests = attribute_digests(sources["customers"], sources["subscriptions"]).checkpoint()
    changed = changed_customers(releases.read_table(spark, f"{state_dir}/attributes"), digests).checkpoint()
    if changed.isEmpty():
        return False
    apply_delta(spark, state_dir, {}, cut_version(cut), sources["customers"], sources["subscriptions"], changed)
    refresh_results(spark, state_dir, None)
    releases.replace_table(digests, f"{state_dir}/attributes")
    return True


def _advance(spark: SparkSession, sources: dict[str, DataFrame], state_dir: str, previous: dt.datetime | None, cut: dt.datetime) -> None:
    """Fold in the rows that arrived after ``previous`` and up to ``cut``, then record ``cut`` as reached."""
    new_rows = {}
    for feed, col in ARRIVAL.items():
        arrived = F.col(col) <= _ts(cut)
        if previous is not None:
            arrived = arrived & (F.col(col) > _ts(previous))
        new_rows[feed] = sources[feed].where(arrived)
    version = cut_version(cut)
    digests = attribute_digests(sources["customers"], sources["subscriptions"]).checkpoint()
    changed = changed_customers(releases.read_table(spark, f"{state_dir}/attributes"), digests)
    apply_delta(spark, state_dir, new_rows, version, sources["customers"], sources["subscriptions"], changed)
    refresh_results(spark, state_dir, version)
    releases.replace_table(digests, f"{state_dir}/attributes")
    _record_cut(spark, f"{state_dir}/progress", cut)


def default_cuts(sources: dict[str, DataFrame], days_before=(180, 30)) -> list[dt.datetime]:
    """Cuts at the given days before the latest arrival, then one at the latest arrival."""
    latest = None
    for name, col in ARRIVAL.items():
        value = sources[name].agg(F.max(col)).first()[0]
        if value is not None and (latest is None or value > latest):
            latest = value
    if latest is None:
        return []
    return [latest - dt.timedelta(days=d) for d in days_before] + [latest]
