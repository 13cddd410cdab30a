"""Mix sources to target weights by temperature, and lay the mix out in shuffled blocks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.numbering import running_total, slices_for
from tidemark.llm.staging import stage

LARGEST_EXPONENT = 64.0


def bisect(holds: Callable[[float], bool], steps: int = 60) -> float:
    """The smallest exponent for which ``holds`` is true; it is true from there on.

    If it is true for none up to LARGEST_EXPONENT, that one.
    """
    low, high = 0.0, 1.0
    if holds(low):
        return low
    while not holds(high):
        if high >= LARGEST_EXPONENT:
            return high
        low, high = high, 2 * high
    for _ in range(steps):
        middle = (low + high) / 2
        low, high = (low, middle) if holds(middle) else (middle, high)
    return high


def exponent_for(tokens: np.ndarray, max_repeats: float | None = None, entropy: float | None = None) -> float:
    """The exponent on the sources' token shares that meets the target.

    ``max_repeats``: the flattest mix in which, once every document is read, no source is
    read more often than this.  ``entropy``: the flattest mix with at most this entropy in
    nats; below that of the shares themselves, the exponent is above 1.  Equally large
    sources stay equal, which can keep the entropy above the target.
    """
    if (max_repeats is None) == (entropy is None):
        raise ValueError("give max_repeats or entropy")
    if not len(tokens):
        return 1.0
    logs = np.log(tokens / tokens.sum())
    if max_repeats is not None:
        return bisect(lambda a: (a - 1) * (logs.min() - logs.max()) <= np.log(max(1.0, max_repeats)))

    def spread(a: float) -> float:
        w = np.exp(a * (logs - logs.max()))
        w /= w.sum()
        return float(-(w * np.log(np.maximum(w, 1e-300))).sum())

    return bisect(lambda a: spread(a) <= entropy)


def mix(docs: DataFrame, key: str = "doc_id", max_repeats: float | None = 4.0, entropy: float | None = None,
        budget: int | None = None, block_tokens: int = 1_000_000, seed: int = 0) -> DataFrame:
    """Realise the mix: every row of ``docs`` as often as its source's weight asks.

    Adds ``mix_tokens`` (words and an end mark), ``mix_repeat`` (0 for the first reading),
    ``mix_block`` and ``mix_order`` (place within the block).  A source's documents are
    shuffled anew for each reading and dealt over the blocks so that every block holds the
    sources in the target weights, to within a document.  Rows come in the order of the mix.
    Without ``budget`` (in tokens) every document is read at least once; a mix sharper than
    the sources themselves needs one.  Null sources form a source of their own; null and
    empty texts count their end mark.  Columns that have the added names give way.  Only the
    totals of the sources, not their names or documents, come to the driver.
    """
    docs = docs.withColumn("mix_tokens", F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long") + 1)
    docs = docs.withColumn("_mix_source", F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")))
    sizes = stage(docs.groupBy("_mix_source").agg(F.sum("mix_tokens").alias("_mix_size"), F.count("*").alias("_mix_rows")), "sources")
    totals = sizes.select("_mix_size", "_mix_rows").toPandas()
    tokens = totals["_mix_size"].to_numpy("float64")
    exponent = exponent_for(tokens, max_repeats if entropy is None else None, entropy)
    if exponent > 1 and budget is None:
        raise ValueError("a mix sharper than the sources themselves needs a budget")
    largest = float(tokens.max(initial=1.0))
    shares = (tokens / largest) ** exponent
    weights = shares / shares.sum() if len(tokens) else shares
    budget = budget or int(np.ceil((tokens / weights).max(initial=0)))
    blocks = max(1, -(-budget // block_tokens))

    quota = F.pow(F.col("_mix_size") / F.lit(largest), F.lit(exponent)) / F.lit(float(shares.sum()) or 1.0) * F.lit(float(budget))
    plan = sizes.select("_mix_source", "_mix_size", quota.alias("_mix_quota"))
    # A hair below a whole number of readings is rounding, not a further one.
    readings = F.greatest(F.ceil(F.col("_mix_quota") / F.col("_mix_size") - 1e-9), F.lit(1)).cast("int")
    read = (docs.join(plan, "_mix_source").withColumn("mix_repeat", F.explode(F.sequence(F.lit(0), readings - 1)))
            .withColumn("_mix_hash", F.xxhash64(key, "mix_repeat", F.lit(seed)))
            .withColumn("_mix_reading", F.concat_ws(":", "mix_repeat", "_mix_source")))
    at = running_total(read, "_mix_reading", "_mix_hash", [F.col(key)], "mix_tokens", slices_for(int(totals["_mix_rows"].sum())), "_mix_at")
    place = F.col("_mix_at") + F.col("mix_repeat") * F.col("_mix_size")
    in_block = Window.partitionBy("mix_block").orderBy("_mix_shuffle", key, "mix_repeat")
    placed = (at.where(place < F.col("_mix_quota") * (1 + 1e-12))
              .withColumn("mix_block", F.least(F.floor(place / F.col("_mix_quota") * blocks), F.lit(blocks - 1)).cast("long"))
              .withColumn("_mix_shuffle", F.xxhash64("_mix_hash", "mix_block")))
    # Ranges of whole blocks serve the window too, so this one shuffle also puts the rows in order.
    return (placed.repartitionByRange("mix_block").withColumn("mix_order", F.row_number().over(in_block) - 1)
            .drop("_mix_source", "_mix_size", "_mix_quota", "_mix_hash", "_mix_reading", "_mix_at", "_mix_shuffle"))
