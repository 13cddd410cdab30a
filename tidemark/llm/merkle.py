"""A Merkle manifest of a dataset: one root digest for all rows, and for each row the proof that it belongs to it."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.grouping import sorted_groups
from tidemark.llm.ordering import in_order
from tidemark.llm.staging import stage

#: Leaves are handled in blocks that each cover a subtree of so many levels.
BLOCK_LEVELS = 10
_STEPS = pa.struct([("before", pa.string()), ("after", pa.string())])
_PROOF = "array<struct<before:string,after:string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row as lowercase hex: each value as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def proof_digest(proof: Column) -> Column:
    """SHA-256 of a proof's digests, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def parents(nodes: list[str]) -> list[str]:
    """The next level up: a digest for every two nodes, and one for a last node without partner."""
    return [sha256("".join(nodes[i:i + 2]).encode()).hexdigest() for i in range(0, len(nodes), 2)]


def fold(leaf: str | None, proof: list[tuple[str, str]]) -> str | None:
    """The root that a leaf and the digests beside its path lead to."""
    for before, after in proof if leaf is not None else ():
        leaf = sha256(f"{before}{leaf}{after}".encode()).hexdigest()
    return leaf


def _height(leaves: int) -> int:
    return (leaves - 1).bit_length()


def _subtrees(level: int, block_levels: int):
    """Build subtrees whose lowest nodes are at ``level``; of those over leaves only the top is returned."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, 2):
            tree, block, size = (group.column(c)[0].as_py() for c in ("tree", "block", "size"))
            nodes, top = group.column("digest").to_pylist(), min(level + block_levels, _height(size))
            for at in range(level, top + 1):
                if at > level:
                    nodes = parents(nodes)
                if at == top or at > level > 0:
                    first = block << (level + block_levels - at)
                    n = len(nodes)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([tree] * n, pa.int64()), pa.array([size] * n, pa.int64()), pa.array([at] * n, pa.int32()),
                         pa.array(range(first, first + n), pa.int64()), pa.array(nodes, pa.string())],
                        names=["tree", "size", "level", "position", "digest"])
    return run


def _upper_nodes(leaves: DataFrame, block_levels: int) -> DataFrame:
    """Nodes from ``block_levels`` up, and the root of smaller trees: ``tree``, ``size``, ``level``, ``position``, ``digest``."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    found, level = None, 0
    current = leaves.select("tree", "size", "position", F.col("leaf").alias("digest"))
    while level == 0 or _height(largest) > level:
        blocks = current.select("tree", F.shiftright("position", block_levels).alias("block"), "position", "size", "digest")
        built = stage(blocks.repartition("tree", "block").sortWithinPartitions("tree", "block", "position")
                      .mapInArrow(_subtrees(level, block_levels), "tree long, size long, level int, position long, digest string"), "nodes")
        found = built if found is None else found.unionByName(built)
        level += block_levels
        current = built.where((F.col("level") == level) & (F.col("size") > 1 << level))
    return found


def _outer_paths(nodes: DataFrame, block_levels: int) -> DataFrame:
    """For each block of leaves the digests beside its path to the root of its tree.

    Siblings within a block follow from its own leaves, so only those above it are wanted.
    A block looks each of them up once, for all its leaves.
    """
    root_level = F.expr("if(size > 1, length(bin(size - 1)), 0)")
    blocks = nodes.where((F.col("level") == F.least(root_level, F.lit(block_levels)))).select("tree", "size", F.col("position").alias("block"))
    levels = F.when(root_level > block_levels, F.sequence(F.lit(block_levels), root_level - 1))
    wanted = blocks.select("tree", "size", "block", F.explode_outer(levels).alias("level")).withColumn(
        "position", F.expr(f"shiftright(block, level - {block_levels}) ^ 1"))
    found = wanted.join(nodes.select("tree", "level", "position", "digest"), ["tree", "level", "position"], "left")
    beside = F.coalesce(F.col("digest"), F.lit(""))
    step = F.struct("level", F.when(F.col("position") % 2 == 0, beside).otherwise("").alias("before"),
                    F.when(F.col("position") % 2 == 1, beside).otherwise("").alias("after"))
    path = F.sort_array(F.collect_list(F.when(F.col("level").isNotNull(), step)))
    return found.groupBy("tree", "block").agg(F.first("size").alias("size"), path.alias("path")).withColumn(
        "path", F.transform("path", lambda s: F.struct(s["before"], s["after"])))


def _expand(block_levels: int):
    """Turn each block, its outer path in the first row, into the proofs of its leaves."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, 2):
            size, path, subroot, root = (group.column(c)[0].as_py() for c in ("size", "path", "subroot", "root"))
            upper = [(s["before"], s["after"]) for s in path]
            rows = group.slice(1).combine_chunks()
            leaves = rows.column("leaf").to_pylist()
            levels = [leaves]
            for _ in range(min(block_levels, _height(size))):
                levels.append(parents(levels[-1]))
            before, after, folded = [], [], []
            for i, shown in enumerate(rows.column("presented").to_pylist()):
                proof = []
                for level, nodes in enumerate(levels[:-1]):
                    at = i >> level
                    other = nodes[at ^ 1] if at ^ 1 < len(nodes) else ""
                    proof.append((other, "") if at % 2 else ("", other))
                proof += upper
                before += [s[0] for s in proof]
                after += [s[1] for s in proof]
                folded.append(fold(shown, proof))
            steps = len(levels) - 1 + len(upper)
            proofs = pa.ListArray.from_arrays(
                pa.array(range(0, steps * len(leaves) + 1, steps) if steps else [0] * (len(leaves) + 1), pa.int32()),
                pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], fields=list(_STEPS)))
            n = len(leaves)
            yield from pa.table({
                "key": rows.column("key"), "leaf": rows.column("leaf"), "subroot": pa.array([subroot] * n, pa.string()),
                "root": pa.array([root] * n, pa.string()), "proof": proofs, "folded_root": pa.array(folded, pa.string())}).to_batches()
    return run


def _roots(nodes: DataFrame) -> DataFrame:
    return nodes.where("level = if(size > 1, length(bin(size - 1)), 0)")


def _proofs(leaves: DataFrame, nodes: DataFrame, above: DataFrame, block_levels: int) -> DataFrame:
    """Proofs of the leaves of many trees; ``above`` continues each path from its tree's root."""
    outer = _outer_paths(nodes, block_levels).join(above, "tree").select(
        "tree", "block", "size", F.lit(-1).cast("long").alias("position"), F.concat("path", "rest").alias("path"), "subroot", "root")
    blocks = leaves.withColumn("block", F.shiftright("position", block_levels)).unionByName(outer, allowMissingColumns=True)
    key = leaves.schema["key"].dataType.simpleString()
    ordered = blocks.select("tree", "block", "position", "size", "key", "leaf", "presented", "path", "subroot", "root")
    return ordered.repartition("tree", "block").sortWithinPartitions("tree", "block", "position").mapInArrow(
        _expand(block_levels), f"key {key}, leaf string, subroot string, root string, proof {_PROOF}, folded_root string")


def prove_rows(rows: DataFrame, key: str, group: str, leaf: Column, presented: Column | None = None,
               block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Build the manifest of ``rows`` and prove each of them.

    The leaves of each ``group`` form a tree in the order of ``key``; the roots of the
    groups, in the order of ``group`` (null first), form the tree that leads to ``root``.
    ``leaf`` is a row's digest (see :func:`row_digest`); ``presented`` the digest that someone
    now claims for it, by default the same.  Returns one row for each row:
    ``key`` under its own name, ``leaf``, ``subroot``, ``root``, ``proof`` (the digests before
    and after its path, from the leaf up), ``folded_root`` (where the presented digest leads)
    and ``verified`` (whether that is ``root``).

    Null keys come first and null groups form a group.  Repeated rows are leaves of their own.
    An empty table gives an empty result.  Other columns are not looked at.
    """
    named = rows.select(F.col(key).alias("key"), F.col(group).alias("group"), leaf.alias("leaf"), (leaf if presented is None else presented).alias("presented"))
    leaves = in_order(named, "group", "key")
    groups = stage(leaves.groupBy("group").agg(F.min("position").alias("tree"), F.count("*").alias("size")), "groups")
    leaves = stage(leaves.join(groups.withColumnRenamed("group", "_group"), F.col("group").eqNullSafe(F.col("_group")))
                   .select("tree", "size", (F.col("position") - F.col("tree")).alias("position"), "key", "leaf", "presented"), "leaves")
    nodes = _upper_nodes(leaves, block_levels)
    subroots = in_order(_roots(nodes).select("tree", "digest"), "tree")
    tops = stage(subroots.select(F.lit(0).cast("long").alias("tree"), F.lit(groups.count()).cast("long").alias("size"), "position",
                                 F.col("tree").alias("key"), F.col("digest").alias("leaf"), F.col("digest").alias("presented")), "subroots")
    top_nodes = _upper_nodes(tops, block_levels)
    ends = _roots(top_nodes).select("tree", F.col("digest").alias("subroot"), F.col("digest").alias("root"), F.array().cast(_PROOF).alias("rest"))
    above = _proofs(tops, top_nodes, ends, block_levels).select(F.col("key").alias("tree"), F.col("leaf").alias("subroot"), "root", F.col("proof").alias("rest"))
    return _proofs(leaves, nodes, above, block_levels).withColumnRenamed("key", key).withColumn("verified", F.col("folded_root") == F.col("root"))
