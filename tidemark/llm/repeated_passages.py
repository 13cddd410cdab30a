"""Remove passages that occur more than once in a corpus, by sampled suffixes that carry the others."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.staging import stage
from tidemark.llm.words import _BASE, _BASE_INVERSE, _BYTE_CODES, U64, mixed, texts_of

GRAM = 64
BLOCK = 4096
CHUNK_ROWS = 20_000


def rolling(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of data[i : i + length] for every i."""
    if len(data) < length:
        return np.zeros(0, dtype=U64)
    powers = np.full(len(data), _BASE, dtype=U64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.concatenate((np.zeros(1, dtype=U64), np.cumsum(_BYTE_CODES[data] * powers, dtype=U64)))
    back = np.full(len(data) - length + 1, _BASE_INVERSE, dtype=U64)
    back[0] = 1
    np.multiply.accumulate(back, out=back)
    return mixed((sums[length:] - sums[:-length]) * back)


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the first smallest value in values[i : i + width], for every i."""
    count = len(values) - width + 1
    if count <= 0:
        return np.zeros(0, dtype=np.int64)
    size = -(-len(values) // width) * width
    padded = np.full(size, np.iinfo(np.uint64).max, dtype=U64)
    padded[:len(values)] = values
    # Smallest value up to, and from, each place within runs of ``width``.
    runs = padded.reshape(-1, width)
    upto = np.minimum.accumulate(runs, axis=1).ravel()
    onward = np.minimum.accumulate(runs[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(onward[:count], upto[width - 1:width - 1 + count])
    # The next place that holds the smallest value lies in the window; it is found among equal values in order.
    order = np.lexsort((np.arange(len(values)), values))
    keys = values[order]
    first = np.searchsorted(keys, least)
    place = order[first]
    late = np.flatnonzero(place < np.arange(count))
    for i in late[np.concatenate(([True], np.diff(least[late]) != 0))] if len(late) else ():
        same = order[np.searchsorted(keys, least[i]):np.searchsorted(keys, least[i], side="right")]
        all_i = late[least[late] == least[i]]
        place[all_i] = same[np.searchsorted(same, all_i)]
    return place


def sampled(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The sampled places, their hashes, and the first and last window start that each one carries.

    Every window of ``length`` bytes is carried by its first smallest gram, which equal
    windows have at the same distance.
    """
    grams = rolling(data, GRAM)
    carrier = lowest(grams, length - GRAM + 1)
    if not len(carrier):
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.int64),) * 2
    starts = np.flatnonzero(np.concatenate(([True], carrier[1:] != carrier[:-1])))
    stops = np.concatenate((starts[1:], [len(carrier)])) - 1
    return carrier[starts], grams[carrier[starts]].view(np.int64), starts, stops


def _sample(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column(1)):
                for i, (a, b) in enumerate(zip(texts.ends[:-1], texts.ends[1:])):
                    hashes = sampled(texts.data[a:b], length)[1]
                    if len(hashes):
                        yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first + i, 1).take(pa.array(np.zeros(len(hashes), np.int32))), pa.array(hashes)],
                                                         names=["node", "gram"])
    return run


def _contexts(length: int):
    """For each sampled place that occurs again: its number, what surrounds it, and which windows it carries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column(1)):
                for i, (a, b) in enumerate(zip(texts.ends[:-1], texts.ends[1:]), texts.first):
                    data = texts.data[a:b]
                    places, hashes, starts, stops = sampled(data, length)
                    again = np.flatnonzero(np.isin(hashes, batch.column(2)[i].values.to_numpy()))
                    if len(again):
                        yield pa.RecordBatch.from_arrays([
                            pa.array(hashes[again]), pa.array(np.full(len(again), batch.column(0)[i].as_py())), pa.array(starts[again]),
                            pa.array(places[again] - starts[again]),
                            pa.array([data[starts[j]:stops[j] + length].tobytes() for j in again], pa.binary()),
                        ], names=["gram", "node", "start", "ahead", "bytes"])
    return run


def _windows(length: int):
    """Windows that occur again in their block as runs of starts; of split groups, also the rest one by one."""
    names = ["node", "start", "stop", "window"]

    def judge(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        gram, block, blocks, node, start, ahead = (rows.column(i).to_numpy() for i in range(6))
        for_bytes = next(texts_of(rows.column(6).combine_chunks(), 1 << 40))
        carried = np.diff(for_bytes.ends) - length + 1
        owner = np.repeat(np.arange(len(carried)), carried)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(carried) - carried, carried)
        hashes = rolling(for_bytes.data, length)[for_bytes.ends[:-1][owner] + nth]
        keys = mixed(hashes + mixed(gram.view(U64)[owner] + (ahead[owner] - nth).astype(U64)))
        inside = mixed(keys + block.astype(U64)[owner])
        _, inverse, counts = np.unique(inside, return_inverse=True, return_counts=True)
        again = counts[inverse] > 1
        at = start[owner] + nth
        edge = np.concatenate(([True], (owner[1:] != owner[:-1]) | (again[1:] != again[:-1])))
        firsts = np.flatnonzero(edge)
        lasts = np.concatenate((firsts[1:], [len(edge)])) - 1
        runs = again[firsts]
        firsts, lasts = firsts[runs], lasts[runs]
        yield pa.RecordBatch.from_arrays([pa.array(node[owner[firsts]]), pa.array(at[firsts]), pa.array(at[lasts] + length), pa.nulls(len(firsts), pa.int64())], names=names)
        split = blocks[owner] > 1
        if split.any():
            alone = np.flatnonzero(split & ~again)
            known = np.unique(keys[split & again]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(node[owner[alone]]), pa.array(at[alone]), pa.array(at[alone] + length), pa.array(keys[alone].view(np.int64))], names=names)
            yield pa.RecordBatch.from_arrays([*(pa.nulls(len(known), pa.int64()) for _ in range(3)), pa.array(known)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, rows]) if held is not None else rows
            if held.num_rows >= CHUNK_ROWS:
                gram, block = held.column(0).to_numpy(), held.column(1).to_numpy()
                changes = np.flatnonzero((gram[1:] != gram[:-1]) | (block[1:] != block[:-1]))
                if len(changes):
                    yield from judge(held.slice(0, int(changes[-1]) + 1))
                    held = held.slice(int(changes[-1]) + 1)
        if held is not None and held.num_rows:
            yield from judge(held)
    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join each text's runs, and describe what is left without them."""
    for batch in batches:
        out = []
        for texts in texts_of(batch.column(1)):
            for i, (a, b) in enumerate(zip(texts.ends[:-1], texts.ends[1:]), texts.first):
                runs = batch.column(2)[i].values
                depth = np.zeros(b - a + 1, dtype=np.int64)
                np.add.at(depth, runs.field("start").to_numpy(), 1)
                np.add.at(depth, runs.field("stop").to_numpy(), -1)
                gone = np.cumsum(depth)[:-1] > 0
                kept = texts.data[a:b][~gone].tobytes()
                out.append((batch.column(0)[i].as_py(), int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()), hashlib.sha256(kept).hexdigest(), kept))
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in out], pa.int64()), pa.array([r[1] for r in out], pa.int64()), pa.array([r[2] for r in out], pa.int64()),
                                          pa.array([r[3] for r in out], pa.string()), pa.array([r[4] for r in out], pa.binary())],
                                         names=["node", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """Cut every byte that lies in a string of ``length`` bytes which starts anywhere else too.

    Returns, per row, ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs cut),
    ``kept_sha256`` and ``kept``, the bytes left.  Strings never cross texts and are judged
    on the input.  Null texts are empty.  Equal texts of at least ``length`` bytes lose all.

    Instead of all suffixes, Spark sorts a sample: in each window of ``length`` bytes the
    smallest gram is sampled, so equal windows share a sampled place at the same distance.
    Places that occur once are done with.  Around the others, the order of the sampled
    suffixes is carried over to all windows between them.  Groups of a place above BLOCK
    rows are judged in blocks, and what is alone in its block is then counted over all.
    """
    if length <= GRAM:
        raise ValueError(f"length must be above {GRAM}")
    payload = F.coalesce(F.col(text).cast("binary"), F.lit("").cast("binary"))
    source = docs.select(F.col(key).alias("id"), payload.alias("text")).withColumn("sha", F.sha2("text", 256)).withColumn("n_bytes", F.octet_length("text").cast("long"))
    named = source.where(F.col("n_bytes") >= length).groupBy("sha").agg(F.count("*").alias("copies"), F.min(F.struct(F.xxhash64("sha").alias("node"))).alias("n"))
    classes = stage(named.select("sha", "copies", "n.node"), "texts")
    # One text of each class; the digest's own hash numbers it.
    texts = stage(source.where(F.col("n_bytes") >= length).groupBy("sha").agg(F.any_value("text").alias("text")).select(F.xxhash64("sha").alias("node"), "text"), "distinct")
    grams = stage(texts.mapInArrow(_sample(length), "node long, gram long"), "grams")
    again = stage(grams.groupBy("gram").agg(F.count("*").alias("rows")).where("rows > 1"), "again")
    touched = stage(grams.join(again, "gram").groupBy("node").agg(F.collect_set("gram").alias("grams")), "touched")
    places = texts.join(touched, "node").select("node", "text", "grams").mapInArrow(_contexts(length), "gram long, node long, start long, ahead long, bytes binary")
    blocks = F.ceil(F.col("rows") / BLOCK)
    judged = stage(places.join(again, "gram").select("gram", F.pmod(F.xxhash64("node", "start"), blocks).alias("block"), blocks.alias("blocks"), "node", "start", "ahead", "bytes")
                   .repartition("gram", "block").sortWithinPartitions("gram", "block").mapInArrow(_windows(length), "node long, start long, stop long, window long"), "judged")
    alone = judged.where("window is not null")
    shared = stage(alone.groupBy("window").count().where("count > 1").select("window"), "windows")
    runs = judged.where("window is null").unionByName(alone.where("node is not null").join(shared, "window", "left_semi"))
    spans = stage(runs.groupBy("node").agg(F.collect_list(F.struct("start", "stop")).alias("runs")), "spans")
    cut = stage(texts.join(spans, "node").select("node", "text", "runs").mapInArrow(
        _cut, "node long, n_removed long, n_spans long, kept_sha256 string, kept binary"), "cut")
    lost = F.coalesce(F.col("copies") > 1, F.lit(False))
    return source.join(classes, "sha", "left").join(cut, "node", "left").select(
        F.col("id").alias(key), "n_bytes",
        F.when(lost, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).cast("long").alias("n_removed"),
        F.when(lost, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(lost, F.sha2(F.lit("").cast("binary"), 256)).otherwise(F.coalesce("kept_sha256", "sha")).alias("kept_sha256"),
        F.when(lost, F.lit("").cast("binary")).otherwise(F.coalesce("kept", "text")).alias("kept"))
