"""Find equal texts with an extendible-hash index on shared files."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.staging import stage

BLANKS = " \t\n\x0b\x0c\r"
#: A bucket of the index holds texts of about so many bytes; at most MOST_BUCKETS are aimed at, so the directory stays small.
BUCKET_BYTES = 32 << 20
MOST_BUCKETS = 1 << 17
#: Bits by which the directory may outgrow its first size; a bucket that is still overfull stays so.
MORE_BITS = 4
#: Groups with more than this share of all rows are joined by broadcast; there are fewer than 1 / LARGE_SHARE of them.
LARGE_SHARE = 1e-4

_ENTRY = "key long, text string, digest string, copies long, chars long, best_id long, best_row long, members array<struct<id:long,row:long>>"
_MEMBERS = pa.list_(pa.struct([("id", pa.int64()), ("row", pa.int64())]))


def without_blanks(text: Column) -> Column:
    """The text without spaces, tabs and line breaks; empty if null."""
    return F.coalesce(F.translate(text, BLANKS, ""), F.lit(""))


def _slot(bits: int) -> Column:
    """The directory slot of a key: its leading bits."""
    return F.shiftrightunsigned("key", 64 - bits) if bits else F.lit(0).cast("long")


def split_buckets(keys: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> tuple[int, DataFrame]:
    """The index directory for ``keys`` (``key``, ``size``): its bits, and the ``bucket`` of every slot.

    Starting from slots that would all fit if sizes were even, the directory doubles as long
    as a bucket is overfull and holds more than one key, up to MORE_BITS times.  Only
    overfull buckets split; the new slots of the others keep sharing theirs.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    capacity = max(bucket_bytes, total // MOST_BUCKETS)
    bits = first = math.ceil(math.log2(max(1, total / capacity)))
    fitting = None
    while True:
        filled = keys.groupBy(_slot(bits).alias("slot")).agg(F.sum("size").alias("size"), F.min("key").alias("low"), F.max("key").alias("high"))
        overfull = (F.col("size") > capacity) & (F.col("low") < F.col("high")) & F.lit(bits < first + MORE_BITS)
        filled = stage(filled.select("slot", F.lit(bits).alias("depth"), overfull.alias("overfull")), "buckets")
        fitting = filled if fitting is None else fitting.unionByName(filled)
        splitting = filled.where("overfull").select("slot")
        if splitting.isEmpty():
            break
        keys = keys.withColumn("slot", _slot(bits)).join(F.broadcast(splitting), "slot", "left_semi").select("key", "size")
        bits += 1
    start = F.expr(f"shiftleft(slot, {bits} - depth)")
    last = F.expr(f"shiftleft(slot + 1, {bits} - depth) - 1")
    directory = fitting.where("not overfull").select(start.alias("bucket"), F.explode(F.sequence(start, last)).alias("slot"))
    return bits, stage(directory, "directory")


def _merge_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One entry for the equal texts of a batch, so a text with many copies travels once a batch."""
    for batch in batches:
        chains: dict[int, dict[str, int]] = {}
        first, members, best = [], [], []
        keys, texts, ids, rows, chars = (batch.column(c).to_pylist() for c in ("key", "text", "id", "row", "chars"))
        for i, (key, text) in enumerate(zip(keys, texts)):
            at = chains.setdefault(key, {}).setdefault(text, len(first))
            if at == len(first):
                first.append(i)
                members.append([])
                best.append(i)
            members[at].append({"id": ids[i], "row": rows[i]})
            if _order(chars[i], ids[i], rows[i]) < _order(chars[best[at]], ids[best[at]], rows[best[at]]):
                best[at] = i
        entries, chosen = batch.take(pa.array(first, pa.int64())), batch.take(pa.array(best, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [entries.column("key"), entries.column("text"), entries.column("digest"), pa.array(map(len, members), pa.int64()), chosen.column("chars"),
             chosen.column("id"), chosen.column("row"), pa.array(members, _MEMBERS)],
            names=["key", "text", "digest", "copies", "chars", "best_id", "best_row", "members"])


def _order(chars: int, number: int | None, row: int) -> tuple:
    """The longest original text comes first, then the smallest id, null last, then the first row."""
    return -chars, number is None, number, row


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the different texts that share a key, and let the texts go.

    Entries come sorted by key; only the different texts of one key are held at a time.
    """
    last, chain = None, []
    for batch in batches:
        links = []
        for key, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
            if key != last:
                last, chain = key, []
            if text not in chain:
                chain.append(text)
            links.append(chain.index(text))
        kept = batch.select([c for c in batch.schema.names if c != "text"])
        yield kept.append_column("chain", pa.array(links, pa.int32()))


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text", bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Index the texts of ``docs``, blanks left out, on the shared folder.

    Returns the stored entries: ``bucket``, ``key`` (the hash), ``chain`` (the number of the text
    among those of that hash), ``digest``, ``copies``, the longest original (``chars``,
    ``best_id``, ``best_row``) and the ``members``.  A text has an entry for each batch of
    rows that it occurs in.  Each bucket, a range of hashes, belongs to one task.
    """
    plain = without_blanks(F.col(text))
    rows = docs.select(F.col(key).cast("long").alias("id"), plain.alias("text"), F.coalesce(F.length(text), F.lit(0)).cast("long").alias("chars"))
    keys = stage(rows.select(F.xxhash64("text").alias("key"), F.octet_length("text").cast("long").alias("size")), "keys")
    bits, directory = split_buckets(keys, bucket_bytes)
    rows = rows.select(F.xxhash64("text").alias("key"), "text", F.sha2("text", 256).alias("digest"), "id", F.monotonically_increasing_id().alias("row"), "chars")
    entries = rows.mapInArrow(_merge_copies, _ENTRY).withColumn("slot", _slot(bits)).join(F.broadcast(directory), "slot").drop("slot")
    owned = entries.repartition("bucket").sortWithinPartitions("bucket", "key")
    return stage(owned.mapInArrow(_chain, f"{_ENTRY.replace('text string, ', '')}, bucket long, chain int"), "index")


def equal_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Group documents whose texts are equal but for spaces, tabs and line breaks.

    Returns one row for each row of ``docs``: ``key`` under its own name, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256`` (of the text without blanks).  Of a group the
    row with the most characters in the original text stays, then the one with the smallest id.

    A null text counts as empty, and empty texts form a group.  Null ids come last.  Of rows
    with equal ids and lengths exactly one stays.  Other columns are not looked at.
    """
    index = build_index(docs, key, text, bucket_bytes)
    best = F.min(F.struct((-F.col("chars")).alias("chars"), F.col("best_id").isNull().alias("unnamed"), "best_id", "best_row"))
    groups = stage(index.groupBy("key", "chain").agg(F.sum("copies").alias("group_size"), best.alias("best")).select(
        "key", "chain", "group_size", F.col("best.best_id").alias("keep_id"), F.col("best.best_row").alias("keep_row")), "groups")
    large = F.col("group_size") > F.lit((groups.agg(F.sum("group_size")).first()[0] or 0) * LARGE_SHARE)
    entries = index.select("key", "chain", "digest", "members")
    joined = entries.join(F.broadcast(groups.where(large)), ["key", "chain"]).unionByName(entries.join(groups.where(~large), ["key", "chain"]))
    return joined.select(F.explode("members").alias("member"), "keep_id", "group_size", "keep_row", "digest").select(
        F.col("member.id").alias(key), "keep_id", "group_size", (F.col("member.row") == F.col("keep_row")).alias("kept"), F.col("digest").alias("text_sha256"))
