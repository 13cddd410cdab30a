"""Join texts whose word n-gram sets have a high Jaccard similarity, by PartEnum signatures."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.components import connected_components
from tidemark.llm.staging import sent_if_small, stage
from tidemark.llm.words import U64, mixed, shingles_of, texts_of, words_of

BLOCK = 256
HUBS = 32
SHARERS = 2048
SKETCH_BITS = 9
BINS = 1 << SKETCH_BITS
COARSE_BINS = 64


class Scheme(NamedTuple):
    """How sets of one size band are signed: groups of the domain, how many of them are spare, parts of a group, parts left out."""

    groups: int
    spare: int
    parts: int
    out: int
    subsets: np.ndarray


@lru_cache(maxsize=None)
def size_bands(percent: int) -> np.ndarray:
    """First size of each band; sets of neighbouring sizes that may link lie in one band or in two next to each other."""
    firsts = [1]
    while firsts[-1] < 1 << 40:
        firsts.append(max(firsts[-1] + 1, int(firsts[-1] * max(100 / percent, 1.05))))
    return np.array(firsts)


@lru_cache(maxsize=None)
def scheme(band: int, percent: int) -> Scheme | None:
    """Signatures for the sets of a band, None if only equal sets can link there.

    Linked sets differ in at most ``most`` members.  Spread over more than most / (out + 1)
    groups, some group has at most ``out`` of them; leaving out every choice of ``out`` of
    its parts once leaves out all that differs, and the rest is equal.  Spare groups add as
    many more of which this holds.
    """
    largest = int(size_bands(percent)[band + 1]) - 1
    most = 2 * largest * (100 - percent) // (100 + percent)
    if most == 0:
        return None
    parts, out = (5, 2) if most < 16 else (2, 1)
    keep = list(combinations(range(parts), parts - out))
    subsets = np.zeros((len(keep), parts), dtype=U64)
    for i, kept in enumerate(keep):
        subsets[i, list(kept)] = 1
    needed = most // (out + 1) + 1
    spare = needed * 15 // 100
    return Scheme(needed + spare, spare, parts, out, subsets)


def signatures(members: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of which any two different sets with the similarity share at least one.

    Parts without members look alike in unrelated sets.  A set signs them only where they
    touch more groups than are spare; otherwise a group without them is left to meet in.
    """
    if not len(members):
        return members
    firsts = size_bands(percent)
    band = int(np.searchsorted(firsts, len(members), side="right")) - 1
    found = []
    for b in (band, band + 1) if 100 * len(members) >= percent * int(firsts[band + 1]) else (band,):
        plan = scheme(b, percent)
        if plan is None:
            continue
        sums = np.zeros(plan.groups * plan.parts, dtype=U64)
        np.add.at(sums, (members % U64(len(sums))).astype(np.int64), mixed(members))
        kept = (sums.reshape(plan.groups, 1, plan.parts) * plan.subsets).sum(axis=2, dtype=U64)
        places = np.arange(kept.size, dtype=U64).reshape(kept.shape) + (U64(b + 1) << U64(40))
        signed = mixed(kept + mixed(places))
        empty = kept == 0
        found.append(signed[~empty] if empty.any(axis=1).sum() <= plan.spare else signed.ravel())
    return np.concatenate(found) if found else members[:0]


def spanning_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect what all links between these sets connect; a search from set to set finds them."""
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(values), dtype=np.int32)
    unseen = np.ones(len(sets), dtype=bool)
    links = []
    for first in range(len(sets)):
        todo = [first] if unseen[first] else []
        unseen[first] = False
        while todo and unseen.any():
            at = todo.pop()
            own = codes[starts[at]:starts[at] + sizes[at]]
            marked[own] = 1
            shared = np.add.reduceat(marked[codes], starts)
            marked[own] = 0
            near = np.flatnonzero(unseen & (100 * shared >= percent * (sizes + sizes[at] - shared)))
            unseen[near] = False
            todo += near.tolist()
            links += [(int(ids[at]), int(ids[j])) for j in near]
    return links


def sketch(members: np.ndarray) -> np.ndarray:
    """How many members fall in each of BINS bins, modulo 256."""
    return np.bincount((members >> U64(64 - SKETCH_BITS)).astype(np.int64), minlength=BINS).astype(np.uint8)


def sketch_links(groups: np.ndarray, nodes: np.ndarray, sizes: np.ndarray, sketches: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the sets of each group whose sketches allow the similarity.

    Two sets differ in at least as many members as their sketches do, so no similar sets
    are left unconnected.  Rows of a group lie together.  Each row's label is a row that the
    links found so far connect it with; rows with equal labels need no more links.
    """
    def possible(bins: np.ndarray) -> np.ndarray:
        gap = bins[a] - bins[b]
        differ = np.minimum(gap, -gap).sum(axis=1, dtype=np.int64)
        return (100 + percent) * differ <= (100 - percent) * (sizes[a] + sizes[b])

    # Few wide bins tell most sets apart; only long ones need the narrow bins.
    coarse = sketches.reshape(len(sketches), COARSE_BINS, -1).sum(axis=2, dtype=np.uint8)
    labels = np.arange(len(nodes))
    at, step = labels, 1
    ends = [(nodes[:0], nodes[:0])]
    while True:
        at = at[at + step < len(nodes)]
        at = at[groups[at] == groups[at + step]]
        if not len(at):
            return tuple(np.concatenate(side) for side in zip(*ends))
        a = at[labels[at] != labels[at + step]]
        b = a + step
        for bins in (coarse, sketches):
            near = possible(bins)
            a, b = a[near], b[near]
        ends.append((nodes[a], nodes[b]))
        np.minimum.at(labels, b, labels[a])
        while (labels[labels] != labels).any():
            labels = labels[labels]
        step += 1


def _describe(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column(1)):
                sets = shingles_of(words_of(texts), words)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(texts.first, len(sets)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array([mixed(s).sum(dtype=U64) for s in sets], dtype=U64).view(np.int64)),
                    pa.array(np.array([mixed(s ^ U64(0x5555)).sum(dtype=U64) for s in sets], dtype=U64).view(np.int64)),
                    pa.array([sketch(s).tobytes() for s in sets], pa.binary()),
                ], names=["id", "n_shingles", "set_a", "set_b", "sketch"])
    return run


def _sign(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for texts in texts_of(batch.column(1)):
                signed = [signatures(s, percent) for s in shingles_of(words_of(texts), words)]
                nodes = np.repeat(ids[texts.first:texts.first + len(signed)], [len(s) for s in signed])
                yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(np.concatenate(signed).view(np.int64))], names=["node", "signature"])
    return run


def _sketch_links(percent: int):
    """Connect the sets of each group; rows come sorted by group, x and y, and the last group waits for its rest."""
    def links_of(rows: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        a, b = sketch_links(np.cumsum(starts), rows["node"].to_numpy(), rows["n_shingles"].to_numpy(),
                            np.frombuffer(b"".join(rows["sketch"].to_pylist()), dtype=np.uint8).reshape(-1, BINS), percent)
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([rest, rows]) if rest is not None else rows
            if not len(rows):
                continue
            keys = np.column_stack([rows[k].to_numpy() for k in ("group", "x", "y")])
            starts = np.concatenate(([True], (keys[1:] != keys[:-1]).any(axis=1)))
            last = int(np.flatnonzero(starts)[-1])
            if last:
                yield links_of(rows.slice(0, last), starts[:last])
            rest = rows.slice(last)
        if rest is not None and len(rest) > 1:
            yield links_of(rest, np.zeros(len(rest), dtype=bool))
    return run


def _link(words: int, percent: int):
    """Link the texts of each group; rows come sorted by group, one group is held at a time."""
    def links_of(ids: list, sets: list) -> pa.RecordBatch:
        found = spanning_links(np.array(ids), sets, percent) if len(sets) > 1 else []
        return pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.int64())],
                                          names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, sets = None, [], []
        for batch in batches:
            keys = list(zip(*(batch.column(i).to_pylist() for i in range(3))))
            numbers = batch.column(3).to_pylist()
            for texts in texts_of(batch.column(4)):
                for i, members in enumerate(shingles_of(words_of(texts), words), texts.first):
                    if keys[i] != group:
                        if len(ids) > 1:
                            yield links_of(ids, sets)
                        group, ids, sets = keys[i], [], []
                    if len(members):
                        ids.append(numbers[i])
                        sets.append(members)
        if len(ids) > 1:
            yield links_of(ids, sets)
    return run


def _links_in(groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Links within each (cluster, x, y) of ``groups``, which also has node and text."""
    keys = ["cluster", "x", "y"]
    return groups.select(*keys, "node", "text").repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        _link(words, percent), "a long, b long")


def _candidate_links(source: DataFrame, rows: DataFrame, nodes: DataFrame, words: int, percent: int) -> DataFrame:
    """Links that connect all nodes whose sets may be similar.

    Sets that share a signature are compared by their sketches, in pairs of blocks where
    more than SHARERS share one.  Near copies share hundreds of signatures; those that the same
    sets share make one group, so that these sets meet once.
    """
    chosen = F.col("id") == F.col("node")
    signed = source.join(sent_if_small(nodes), chosen, "left_semi").mapInArrow(_sign(words, percent), "node long, signature long")
    sharing = Window.partitionBy("signature")
    group = F.xxhash64(F.bit_xor(F.xxhash64("node")).over(sharing), F.min("node").over(sharing), F.count("*").over(sharing))
    shared = stage(signed.select("node", F.count("*").over(sharing).alias("sharers"), group.alias("group")).where("sharers > 1").distinct(), "shared")
    blocks = F.ceil(F.col("sharers") / SHARERS)
    own = F.pmod(F.xxhash64("node"), blocks)
    met = (shared.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
           .select("group", "node", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y")))
    sketches = rows.join(nodes, chosen, "left_semi").select(F.col("id").alias("node"), "n_shingles", "sketch").distinct()
    keys = ["group", "x", "y"]
    links = met.join(sketches, "node").repartition(*keys).sortWithinPartitions(*keys, "node").mapInArrow(_sketch_links(percent), "a long, b long")
    return links.where("a <> b")


def similar_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Group texts linked by word n-gram sets of at least ``percent`` % Jaccard similarity.

    Returns, per row, ``key``, ``n_shingles`` (distinct n-grams, A-Z lower-cased; a text of
    fewer words is one n-gram) and ``component_id``, the smallest key reachable by links.
    Null and blank texts have no n-grams and link with nothing.  Rows with a null key link
    with nothing either; rows that share a key count as linked where one of them is.

    Equal sets form one class.  Different sets that share a signature, and whose counts of
    n-grams by hash do not rule out the similarity, meet in a cluster, and clusters are
    searched in blocks of bounded size.  Blocks of a large cluster share some hubs, which
    join most of it; what stays apart from its largest part is then compared with all of
    the cluster.  No link is missed, and no pairs are listed.
    """
    source = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    rows = stage(source.mapInArrow(_describe(words), "id long, n_shingles long, set_a long, set_b long, sketch binary"), "sets")
    same = ["n_shingles", "set_a", "set_b"]
    classes = stage(rows.where("n_shingles > 0 and id is not null").groupBy(*same).agg(F.min("id").alias("node")), "classes")
    clusters = stage(connected_components(_candidate_links(source, rows, stage(classes.select("node").distinct(), "nodes"), words, percent))
                     .withColumnRenamed("component", "cluster"), "clusters")

    sizes = stage(clusters.groupBy("cluster").agg(F.count("*").alias("size")), "sizes")
    blocks = F.ceil(F.col("size") / BLOCK)
    # Few texts lie in clusters, so the clusters go to the texts.
    placed = sent_if_small(stage(clusters.join(sizes, "cluster"), "placed"))
    members = stage(source.join(placed, F.col("id") == F.col("node")).drop("id")
                    .withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("node"), blocks)), "members")
    is_hub = F.pmod(F.xxhash64("node", F.lit("hub")), F.col("size")) < HUBS
    blocks_of = F.when((F.col("blocks") > 1) & is_hub, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array("block"))
    links = stage(_links_in(members.withColumn("x", F.explode(blocks_of)).withColumn("y", F.lit(0)), words, percent), "found")
    labels = stage(connected_components(links), "labels")

    large = members.where("blocks > 1").drop("text").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    parts = large.groupBy("cluster", "component").agg(F.count("*").alias("part"))
    main = parts.groupBy("cluster").agg(F.max_by("component", F.struct("part", "component")).alias("main"))
    apart = stage(large.join(main, "cluster").where("component <> main").select("cluster", "node"), "apart")
    if not apart.isEmpty():
        strays = apart.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).alias("rows"))
        wide = members.join(strays, "cluster")
        row = F.pmod(F.xxhash64("node", F.lit("row")), F.col("rows"))
        down = wide.withColumn("x", F.explode(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1))).withColumn("y", F.col("block"))
        across = (wide.join(apart.select("node"), "node", "left_semi").withColumn("x", row)
                  .withColumn("y", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
        more = _links_in(down.unionByName(across), words, percent)
        labels = stage(connected_components(links.union(more)), "labels")

    named = rows.drop("sketch").join(classes, same, "left").join(labels, "node", "left")
    return named.select(F.col("id").alias(key), "n_shingles",
                        F.when(F.col("id").isNotNull(), F.coalesce("component", "node", "id")).alias("component_id"))


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of similar texts: that with the smallest key.  Rows with a null key stay."""
    groups = stage(similar_texts(docs, key, text, words, percent).where(F.col(key).isNotNull()), "groups")
    first = stage(groups.where(F.col(key) == F.col("component_id")).select(key).distinct(), "first")
    kept = docs.join(sent_if_small(first), key, "left_semi")
    if not groups.groupBy(key).count().where("count > 1").isEmpty():
        kept = kept.dropDuplicates([key])
    return kept.unionByName(docs.where(F.col(key).isNull()))
