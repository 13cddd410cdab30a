"""Find near-duplicate embeddings with a forest of random-projection trees."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from tidemark.llm.components import connected_components
from tidemark.llm.grouping import sorted_groups
from tidemark.llm.staging import stage

LEAF = 3000
BLOCK = 4000
FEWEST_TO_CENTRE = 16
MOST_LEVELS = 8
MOST_TREES = 64
#: Vectors are sent to the leaves of so many trees at a time; more need more disk at once.
TREES_AT_ONCE = 2


class Tree(NamedTuple):
    """Random directions per level; an inner node sends a vector to the child of the direction it lies furthest along.

    Node i looks at the first ``widths[i]`` directions (none: it is a leaf), from the centre whose
    projections are ``centres[rows[i]]``, and has two children a direction from ``firsts[i]`` on.
    """

    directions: list[np.ndarray]
    widths: np.ndarray
    firsts: np.ndarray
    rows: np.ndarray
    centres: np.ndarray


def unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, so that squares neither overflow nor vanish.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _child(away: np.ndarray, widths: np.ndarray | int) -> np.ndarray:
    strength = np.where(np.arange(away.shape[1]) < np.reshape(widths, (-1, 1)), np.abs(away), -1)
    best = strength.argmax(axis=1)
    return 2 * best + (away[np.arange(len(away)), best] > 0)


def leaf_of(vectors: np.ndarray, tree: Tree) -> np.ndarray:
    """The leaf of each unit vector."""
    node = np.zeros(len(vectors), dtype=np.int32)
    for directions in tree.directions:
        at = np.flatnonzero(tree.widths[node])
        inner = node[at]
        node[at] = tree.firsts[inner] + _child(vectors[at] @ directions - tree.centres[tree.rows[inner]], tree.widths[inner])
    return node


def grow_tree(sample: np.ndarray, rows: int, cosine: float, rng: np.random.Generator) -> Tree:
    """Split until leaves hold at most about LEAF of ``rows`` vectors, or vectors hardly further apart than linked ones."""
    width = sample.shape[1]
    directions, widths, firsts, at, centres = [], [0], [0], [0], []
    level = [(0, np.arange(len(sample)), sample.mean(axis=0) if len(sample) else np.zeros(width))]
    while level and len(directions) < MOST_LEVELS:
        turned = np.linalg.qr(rng.standard_normal((width, width)))[0]
        below = []
        for node, members, centre in level:
            inside = len(members) / len(sample) * rows if len(members) else 0
            if inside <= LEAF:
                continue
            if len(members) >= FEWEST_TO_CENTRE:
                centre = sample[members].mean(axis=0)
                if ((sample[members] - centre) ** 2).sum(axis=1).mean() < 4 * (1 - cosine):
                    continue
            widths[node], firsts[node], at[node] = int(np.clip(np.ceil(inside / LEAF), 1, width)), len(widths), len(centres)
            centres.append(centre @ turned)
            child = _child(sample[members] @ turned - centres[-1], widths[node])
            below += [(firsts[node] + i, members[child == i], centre) for i in range(2 * widths[node])]
            for numbers in (widths, firsts, at):
                numbers += [0] * (2 * widths[node])
        if below:
            directions.append(turned)
        level = below
    return Tree(directions, np.array(widths), np.array(firsts, dtype=np.int32), np.array(at), np.array(centres).reshape(len(centres), width))


def grow(sample: np.ndarray, rows: int, cosine: float, recall: float, seed: int = 0) -> list[Tree]:
    """Grow trees until ``recall`` of pairs at just ``cosine`` share a leaf, tried on partners made for sampled vectors."""
    rng = np.random.default_rng(seed)
    tried = sample[:5000]
    aside = rng.standard_normal(tried.shape)
    aside -= (aside * tried).sum(axis=1, keepdims=True) * tried
    partners = cosine * tried + np.sqrt(1 - cosine ** 2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    apart = np.ones(len(tried), dtype=bool)
    forest = []
    while not forest or (apart.sum() > (1 - recall) * len(tried) and len(forest) < MOST_TREES):
        forest.append(grow_tree(sample, rows, cosine, rng))
        apart &= leaf_of(tried, forest[-1]) != leaf_of(partners, forest[-1])
    return forest


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros, which change no cosine."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(column), width), dtype=values.dtype)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _place(forest: list[Tree], width: int):
    """Add each vector's leaf in every tree, and pack the vector into bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            *others, column = batch.columns
            vectors = _matrix(column, width)
            directed = unit(vectors.astype(np.float64))
            leaves = np.column_stack([leaf_of(directed, tree) for tree in forest])
            yield pa.RecordBatch.from_arrays([
                *others, pa.array(np.diff(column.offsets.to_numpy()), pa.int32()),
                pa.array([v.tobytes() for v in vectors], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.arange(0, leaves.size + 1, len(forest), dtype=np.int32)), pa.array(leaves.ravel(), pa.int32())),
            ], names=["node", "copies", "key", "key2", "size", "vector", "leaves"])
    return run


def _near(vectors: np.ndarray, cosine: float) -> np.ndarray:
    """Which unit vectors are near which: in single precision, and in double where that could err."""
    short = vectors.astype(np.float32)
    found = short @ short.T
    slack = (vectors.shape[1] + 8) * 2.0 ** -23
    near = found >= np.float32(cosine + slack)
    unsure = found >= np.float32(cosine - slack)
    unsure ^= near
    np.fill_diagonal(unsure, False)
    rows = np.flatnonzero(unsure.any(axis=1))
    if len(rows):
        inside = np.ix_(rows, rows)
        near[inside] |= unsure[inside] & (vectors[rows] @ vectors[rows].T >= cosine)
    np.fill_diagonal(near, False)
    return near


def _compare(cosine: float, width: int, dtype: type):
    """Links in each leaf, or between two blocks of it: counts per vector, and a spanning set of pairs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, 4):
            group = group.combine_chunks().to_batches()[0]
            x, y = (group.column(i)[0].as_py() for i in (2, 3))
            block, node, copies, sizes = (group.column(i).to_numpy() for i in (4, 5, 6, 7))
            packed = np.frombuffer(b"".join(group.column(8).to_pylist()), dtype=dtype).reshape(-1, width)
            near = _near(unit(packed.astype(np.float64)), cosine)
            linked = np.flatnonzero(near.any(axis=1))
            if not len(linked):
                continue
            near = near[np.ix_(linked, linked)]
            block, sizes = block[linked], sizes[linked]
            near &= sizes[:, None] == sizes
            if x != y:
                near &= block[:, None] != block
            # A pair counts only in the first tree where both share a leaf.
            earlier = group.column(9).take(pa.array(linked)).flatten().to_numpy().reshape(len(linked), -1)
            for leaves in earlier.T:
                near &= leaves[:, None] != leaves
            counts = near @ copies[linked]
            ids = node[linked]
            pairs, unseen = [], np.ones(len(ids), dtype=bool)
            for first in range(len(ids)):
                todo, unseen[first] = [first] if unseen[first] else [], False
                while todo:
                    i = todo.pop()
                    next_to = np.flatnonzero(near[i] & unseen)
                    unseen[next_to] = False
                    todo += next_to.tolist()
                    pairs += [(ids[i], ids[j]) for j in next_to]
            some = counts > 0
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([ids[some], np.array([p[0] for p in pairs], dtype=np.int64)])),
                pa.array([None] * int(some.sum()) + [int(p[1]) for p in pairs], pa.int64()),
                pa.array(np.concatenate([counts[some], np.zeros(len(pairs), dtype=np.int64)]).astype(np.int64)),
            ], names=["a", "b", "links"])
    return run


def similar_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = 0.9, recall: float = 0.998,
                    sample_rows: int = 100_000, seed: int = 0) -> DataFrame:
    """Group vectors of at least ``cosine`` similarity, as far as the forest brings them together.

    Returns, per row, ``key``, ``n_links`` (other rows linked directly), ``component_id``
    (smallest key reachable by links) and ``kept`` (whether that is the row itself).  Null,
    empty and zero vectors, and those with a null, NaN or infinite component, link with
    nothing; so do vectors of different lengths.  Every link is checked in double precision.

    Equal vectors are compared once and counted as often as they occur.  The trees are
    fitted on at most about ``sample_rows`` vectors; every vector is placed and compared.
    There are as many trees as pairs at just ``cosine`` need to meet with a chance of
    ``recall``; closer pairs meet more often.  The vectors go to the leaves of a few trees at a
    time.  Leaves above BLOCK vectors are compared block by block, none is cut.
    """
    single = isinstance(rows.select(vector).schema[0].dataType.elementType, FloatType)
    source = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<float>" if single else "array<double>").alias("vector"))
    fits = F.coalesce(F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("vector", lambda v: v != 0), F.lit(False))
    # Two hashes stand for a vector; rows that link with nothing have only one, which spreads them.
    source = source.withColumn("fits", fits & F.col("id").isNotNull()).select(
        "*", F.when(F.col("fits"), F.xxhash64("vector")).otherwise(F.xxhash64("id")).alias("key"), F.when(F.col("fits"), F.xxhash64(F.lit(1), "vector")).alias("key2"))
    able = source.where("fits")
    count, width = able.agg(F.approx_count_distinct("key", 0.02), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    drawn = F.pmod(F.xxhash64("vector", F.lit(seed)), F.lit(1 << 40)) < F.lit(sample_rows / max(count, 1) * (1 << 40))
    sample = able.where(drawn).select("vector").distinct().toArrow().column("vector").combine_chunks()
    vectors = _matrix(sample, width).astype(np.float64) if len(sample) else np.zeros((0, width))
    forest = grow(unit(vectors[np.lexsort(vectors.T)]) if len(sample) else vectors, count, cosine, recall, seed)

    classes = able.groupBy("vector").agg(F.min("id").alias("node"), F.count("*").alias("copies"), F.first("key").alias("key"), F.first("key2").alias("key2"))
    placed = stage(classes.select("node", "copies", "key", "key2", "vector").mapInArrow(
        _place(forest, width), "node long, copies long, key long, key2 long, size int, vector binary, leaves array<int>"), "placed")
    crowded = stage(placed.select(F.posexplode("leaves").alias("tree", "leaf")).groupBy("tree", "leaf").agg(F.count("*").alias("rows"))
                    .where(F.col("rows") > BLOCK).select("tree", "leaf", F.ceil(F.col("rows") / BLOCK).alias("blocks")), "crowded")
    own = F.pmod(F.xxhash64("node", "tree", "leaf"), F.col("blocks"))
    meets = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.struct(
        F.least("block", other).alias("x"), F.greatest("block", other).alias("y")))
    found = []
    for first in range(0, len(forest), TREES_AT_ONCE):
        sent = placed.select("*", F.posexplode(F.slice("leaves", first + 1, TREES_AT_ONCE)).alias("tree", "leaf")).withColumn("tree", F.col("tree") + first)
        pairs = (sent.join(crowded, ["tree", "leaf"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
                 .withColumn("block", own).withColumn("meet", F.explode(meets))
                 .select(F.col("tree").cast("long"), F.col("leaf").cast("long"), "meet.x", "meet.y", "block", "node", "copies", "size", "vector",
                         F.slice("leaves", F.lit(1), F.col("tree")).alias("earlier")))
        found.append(stage(pairs.repartition("tree", "leaf", "x", "y").sortWithinPartitions("tree", "leaf", "x", "y").mapInArrow(
            _compare(cosine, width, np.float32 if single else np.float64), "a long, b long, links long"), "found"))
    found = reduce(DataFrame.union, found)

    links = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    labels = connected_components(found.where("b is not null").select("a", "b"))
    groups = stage(placed.select("node", "copies", "key", "key2").join(links, "node", "left").join(labels, "node", "left")
                   .select("key", "key2", "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component"), "groups")
    return source.select("id", "key", "key2").join(groups, ["key", "key2"], "left").select(
        F.col("id").alias(key), F.when(F.col("id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "node", "id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(False)))
