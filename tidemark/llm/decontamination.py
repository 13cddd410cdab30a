"""Find benchmark items copied into documents, with fingerprints of item-sized windows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.staging import stage

#: Benchmarks with up to this many anchor shingles are sent to every executor (24 bytes each).
MOST_BROADCAST = 2_000_000


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out a single time, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def shingles(text: Column, words: int) -> Column:
    """Hashes of all runs of ``words`` words, in order and with repeats; a shorter text is one run.

    Words are runs of letters and digits in lower case.
    """
    hashes = F.transform(F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), ""), lambda w: F.xxhash64(w))
    return once(hashes, lambda all: F.when(F.size(all).between(1, words - 1), F.array(F.xxhash64(all, F.lit("whole")))).otherwise(F.transform(
        F.slice(all, 1, F.greatest(F.size(all) - (words - 1), F.lit(0))),
        lambda h, i: F.xxhash64(h, *[F.get(all, i + k) for k in range(1, words)]))))


def fingerprint(members: Column) -> Column:
    """SimHash: each of 64 bits is the one that more than half of the members have."""
    powers = F.array(*[F.lit(1 << b if b < 63 else -(1 << 63)) for b in range(64)])
    return once(members, lambda all: F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda bits, b: bits.bitwiseOR(
        F.when(2 * F.size(F.filter(all, lambda m: F.getbit(m, b) == 1)) > F.size(all), F.get(powers, b)).otherwise(F.lit(0).cast("long")))))


def hamming_blocks(bits: Column, radius: int) -> Column:
    """Cut 64 bits into radius + 1 blocks: fingerprints at most ``radius`` apart agree in one."""
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    return F.array(*[F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(bits, a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("value"))
                     for i, (a, b) in enumerate(zip(edges, edges[1:]))])


def weighted_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity of two lists of shingles, each weighing as often as it occurs."""
    def times(members: Column, x: Column) -> Column:
        return F.size(F.filter(members, lambda m: m == x))

    shared = F.aggregate(F.array_distinct(a), F.lit(0), lambda total, x: total + F.least(times(a, x), times(b, x)))
    return shared / (F.size(a) + F.size(b) - shared)


def find_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text",
               words: int = 5, similarity: float = 0.8, radius: int = 20) -> DataFrame:
    """Each document and item where some window of the document is at least ``similarity`` like the item.

    Returns ``key``, ``item_key``, the best ``similarity`` and ``first_word``, where its window
    begins (from 0).  A window has as many words as the item; a shorter document is one window.
    An item of fewer than ``words`` words is found in documents that consist of it: phrases
    that short occur in clean texts too.  Null texts, and those without words, match nothing.

    Of an item with n shingles, a window that similar misses at most a share of
    (1 - s) / (1 + s).  So one of any larger choice of the item's shingles is in it: the
    rarest are looked up in all documents, and each hit says where windows may begin.
    These windows meet items of their size with which they share a block of fingerprint
    bits, and the exact similarity decides.  Items 0.8 alike differ in about 10 of 64 bits;
    with the radius of 20 fewer than one in a thousand is missed.
    """
    missing = (1 - similarity) / (1 + similarity)
    item = stage(items.select(F.col(item_key).alias("item"), shingles(F.col(item_text), words).alias("members"))
                 .where(F.size("members") > 0).distinct().withColumn("bits", fingerprint(F.col("members"))).withColumn("n", F.size("members")), "items")
    placed = item.select("item", "n", F.posexplode("members").alias("at", "shingle"))
    common = placed.groupBy("shingle").agg(F.count("*").alias("uses"))
    ranked = placed.join(common, "shingle").groupBy("item", "n").agg(F.array_sort(F.collect_list(F.struct("uses", "shingle", "at"))).alias("all"))
    anchors = stage(ranked.select("n", F.explode(F.slice("all", 1, F.floor(F.col("n") * missing).cast("int") + 1)).alias("anchor"))
                    .select("n", "anchor.shingle", "anchor.at").distinct(), "anchors")
    small = anchors.count() <= MOST_BROADCAST

    source = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    version = F.xxhash64("text")
    hits = (source.select("id", version.alias("version"), F.posexplode(shingles(F.col("text"), words)).alias("position", "shingle"))
            .join(F.broadcast(anchors) if small else anchors, "shingle"))
    # Words put in or left out before a hit move it, and each costs a shingle of what may be missing.
    slack = F.greatest(F.floor(F.col("n") * missing).cast("int") - (words - 1), F.lit(0))
    begins = stage(hits.select("id", "version", "n", F.explode(F.sequence(F.col("position") - F.col("at") - slack, F.col("position") - F.col("at") + slack)).alias("begin"))
                   .groupBy("id", "version").agg(F.collect_set(F.struct("n", "begin")).alias("begins")), "begins")
    found = (source.withColumn("version", version).join(begins, ["id", "version"]).select("id", "begins", shingles(F.col("text"), words).alias("all"))
             .withColumn("window", F.explode("begins")).select("id", "all", "window.n", "window.begin")
             .withColumn("begin", F.greatest(F.least(F.col("begin"), F.size("all") - F.col("n")), F.lit(0)))
             .select("id", "n", "begin", F.slice("all", F.col("begin") + 1, F.col("n")).alias("members")).distinct())
    windows = stage(found.withColumn("bits", fingerprint(F.col("members"))), "windows")

    def blocks(df: DataFrame, *columns: str) -> DataFrame:
        return df.select("n", *columns, F.explode(hamming_blocks(F.col("bits"), radius)).alias("_b")).select("n", *columns, "_b.block", "_b.value")

    near = (blocks(windows, "id", "begin", "members", "bits")
            .join(blocks(item.withColumnsRenamed({"members": "item_members", "bits": "item_bits"}).withColumn("bits", F.col("item_bits")), "item", "item_members", "item_bits"),
                  ["n", "block", "value"])
            .where(F.bit_count(F.col("bits").bitwiseXOR(F.col("item_bits"))) <= radius)
            # Of the blocks in which a pair agrees, only the first speaks for it.
            .where(F.col("block") == F.array_position(F.transform(F.arrays_zip(hamming_blocks(F.col("bits"), radius).alias("x"), hamming_blocks(F.col("item_bits"), radius).alias("y")),
                                                                  lambda z: z["x"] == z["y"]), True) - 1))
    scored = near.withColumn("similarity", weighted_similarity(F.col("members"), F.col("item_members"))).where(F.col("similarity") >= similarity)
    best = scored.groupBy("id", "item").agg(F.max(F.struct("similarity", (-F.col("begin")).alias("begin"))).alias("best"))
    return best.select(F.col("id").alias(key), F.col("item").alias(item_key), "best.similarity", (-F.col("best.begin")).alias("first_word"))


def without_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", **options: object) -> DataFrame:
    """The documents in which no benchmark item is found; rows with a null key stay."""
    leaks = stage(find_leaks(docs, items, key, **options).select(key).distinct(), "leaks")
    return docs.join(leaks, key, "left_anti")
