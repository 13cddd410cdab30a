"""Risk listings, band transitions and the long-run band mix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.fact import latest_month_rows

WATCHLIST_COLUMNS = [
    "customer_id", "company_name", "region", "plan_name", "ending_mrr", "risk_score", "risk_band",
    "usage_ratio_vs_trailing_3m", "payment_failures", "high_priority_tickets", "avg_csat",
]
SNAPSHOT_COLUMNS = [
    "customer_id", "company_name", "region", "plan_name", "ending_mrr", "active_users_avg", "ticket_count",
    "payment_failures", "risk_score", "risk_band",
]
BANDS = ("high", "medium", "low")



def risk_order() -> list:
    """Riskiest first: score, then MRR, descending; customer id breaks ties."""
    return [F.desc("risk_score"), F.desc("ending_mrr"), F.asc("customer_id")]


def churn_risk_watchlist(fact: DataFrame, top_n: int = 20, latest: Column | None = None) -> DataFrame:
    """The ``top_n`` latest-month accounts by risk score, then MRR; any band, active or not.

    An ordered limit plans as a top-k (each task keeps only its best ``top_n``), not as
    a full sort.
    """
    return latest_month_rows(fact, latest).orderBy(*risk_order()).limit(top_n).select(*WATCHLIST_COLUMNS)


def latest_customer_snapshot(fact: DataFrame, latest: Column | None = None) -> DataFrame:
    """Every latest-month account with MRR, usage, tickets, failures and risk; riskiest first."""
    return latest_month_rows(fact, latest).orderBy(*risk_order()).select(*SNAPSHOT_COLUMNS)


def churned_accounts_listing(fact: DataFrame) -> DataFrame:
    """Every churned customer-month with the MRR it lost, tenure, plan, region and last score."""
    return (
        fact.where(F.col("churned_customer") == 1)
        .select(
            "customer_id", "metric_month", "company_name", "region", "plan_name",
            F.col("mrr_before").alias("lost_mrr"), "months_since_signup", "risk_score",
        )
        .orderBy(F.asc("metric_month"), F.desc("lost_mrr"), F.asc("customer_id"))
    )


def band_transitions(fact: DataFrame) -> DataFrame:
    """Customer-level transitions between consecutive calendar months.

    The fact is unique per customer-month, so a self-join of each row with the row of
    the month before (shifted by one month) finds every transition as an equi-join,
    partitioned by customer; no per-customer ordering or collection is needed.
    """
    later = fact.select("customer_id", "metric_month", F.col("risk_band").alias("to_band"))
    earlier = fact.select(
        "customer_id",
        F.add_months("metric_month", 1).alias("metric_month"),
        F.col("risk_band").alias("from_band"),
    )
    return later.join(earlier, ["customer_id", "metric_month"], "inner")


def risk_band_transitions(fact: DataFrame) -> DataFrame:
    """Accounts moving from one band to another (or staying) per later month."""
    return (
        band_transitions(fact)
        .groupBy("metric_month", "from_band", "to_band")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def band_transition_matrix(fact: DataFrame) -> DataFrame:
    """Pooled transition probabilities P[from][to] over all months, bands high/medium/low.

    A band with no outgoing transition stays put with probability 1.  The result has
    at most nine rows whatever the size of the fact.
    """
    counts = band_transitions(fact).groupBy("from_band", "to_band").agg(F.count(F.lit(1)).alias("n"))
    spark = fact.sparkSession
    grid = spark.createDataFrame([(a, b) for a in BANDS for b in BANDS], "from_band string, to_band string")
    full = grid.join(counts, ["from_band", "to_band"], "left").fillna({"n": 0})
    totals = full.groupBy("from_band").agg(F.sum("n").alias("out_n"))
    return full.join(totals, "from_band").select(
        "from_band",
        "to_band",
        F.when(F.col("out_n") == 0, F.when(F.col("from_band") == F.col("to_band"), 1.0).otherwise(0.0))
        .otherwise(F.col("n") / F.col("out_n"))
        .alias("p"),
    )


def stationary_shares(p: list[list[float]], start: list[float] | None = None) -> list[float]:
    """Long-run distribution ``lim u·P^n`` of a small stochastic matrix.

    Where the plain limit does not exist (a periodic chain), returns the limit of the
    running average, which equals it otherwise.  For three states every period divides
    6, so averaging ``u·P^N·P^k`` over k = 0..5 at a huge multiple N of 6 (reached by
    repeated squaring) removes both the transient and the periodic part.
    """
    n = len(p)
    u = start or [1.0 / n] * n

    def mul(a, b):
        rows = [[sum(a[i][k] * b[k][j] for k in range(n)) for j in range(n)] for i in range(n)]
        # Each row sums to 1; squaring would amplify what rounding adds.
        return [[x / sum(row) for x in row] for row in rows]

    q = p
    for _ in range(5):
        q = mul(q, p)  # q = P^6
    for _ in range(48):
        q = mul(q, q)  # q = P^(6·2^48)
    acc = [0.0] * n
    step = q
    for _ in range(6):
        row = [sum(u[i] * step[i][j] for i in range(n)) for j in range(n)]
        acc = [a + r / 6.0 for a, r in zip(acc, row)]
        step = mul(step, p)
    total = sum(acc)
    return [a / total for a in acc]


def risk_band_steady_state(fact: DataFrame) -> DataFrame:
    """Long-run share of accounts per risk band from pooled month-to-month transitions.

    Spark reduces the fact to the nine transition probabilities; only that 3×3
    matrix reaches the driver, where its limit is taken.
    """
    probs = {(r["from_band"], r["to_band"]): float(r["p"]) for r in band_transition_matrix(fact).collect()}
    matrix = [[probs[(a, b)] for b in BANDS] for a in BANDS]
    shares = stationary_shares(matrix)
    rows = [(band, shares[i], *matrix[i]) for i, band in enumerate(BANDS)]
    return fact.sparkSession.createDataFrame(
        rows, "risk_band string, share double, p_to_high double, p_to_medium double, p_to_low double"
    )
