"""Place rows on storage shards by a weighted hash tree of regions, racks and shards."""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.numbering import running_total, slices_for


class Shard(NamedTuple):
    """A leaf of the tree; rows reach it in proportion to its weight."""

    region: str
    rack: str
    shard: int
    weight: float = 1.0


def even_topology(shards: int, racks_per_region: int = 2, shards_per_rack: int = 5) -> list[Shard]:
    """``shards`` equal leaves, filled rack by rack and region by region."""
    return [Shard(f"region{i // (racks_per_region * shards_per_rack)}", f"rack{i // shards_per_rack}", i) for i in range(shards)]


def extended(topology: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The topology with one more shard, in a region of its own.

    All other weights stay as they are, so rows move only into the new shard.
    """
    number = max((s.shard for s in topology), default=-1) + 1
    return [*topology, Shard(f"added{number}", "rack", number, weight)]


def place(key: Column, topology: list[Shard], seed: int = 0) -> Column:
    """The shard of each key.

    At every level each child draws ``log(u) / weight`` from a hash of the key and the
    child's name, and the largest draw wins.  A child's draw depends on nothing but its
    own name and weight: a changed weight moves rows only into or out of the subtrees
    that hold it.
    """
    if not topology or min(s.weight for s in topology) <= 0:
        raise ValueError("the topology needs at least one shard, and weights above 0")

    node = F.lit(1)
    parents = [("", topology)]
    for level in (lambda s: s.region, lambda s: s.rack, lambda s: s.shard):
        families, nodes = [], []
        for path, inside in parents:
            children: dict[object, list[Shard]] = defaultdict(list)
            for s in inside:
                children[level(s)].append(s)
            family = []
            for name, below in children.items():
                nodes.append((f"{path}/{name}", below))
                family.append(F.struct(F.lit(nodes[-1][0]).alias("name"), F.lit(float(sum(s.weight for s in below))).alias("weight"),
                                       F.lit(len(nodes)).alias("node")))
            families.append(F.array(*family))
        draws = F.transform(F.element_at(F.array(*families), node), lambda child: F.struct(
            (F.log(_uniform(key, child["name"], seed)) / child["weight"]).alias("draw"), child["node"].alias("node")))
        node = F.array_max(draws)["node"]
        parents = nodes
    return F.element_at(F.array(*[F.lit(below[0].shard) for _, below in parents]), node)


def _uniform(key: Column, name: Column, seed: int) -> Column:
    """A number between 0 and 1, both excluded, that key and name decide."""
    return (F.shiftrightunsigned(F.xxhash64(key, name, F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))


def shard_rows(df: DataFrame, key: str, topology: list[Shard], seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot``, a gapless number from 0 within the shard.

    Every row is placed.  Rows with equal keys, null keys included, share a shard and
    get slots of their own.  An empty table stays empty.  Columns called ``shard`` or ``slot``
    give way.
    """
    rows = df.count()
    placed = df.withColumn("shard", place(F.col(key), topology, seed)).withColumn("_slot_hash", F.xxhash64(F.col(key), F.lit("slot")))
    slots = running_total(placed.withColumn("_slot_one", F.lit(1).cast("long")), "shard", "_slot_hash", [F.col(key)], "_slot_one",
                          slices_for(rows // len(topology)), "slot")
    return slots.select(*[c for c in df.columns if c not in ("shard", "slot")], "shard", "slot")
