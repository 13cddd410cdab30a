"""Mine hard negatives for contrastive training by inner product, with angles to reference directions as a filter."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.staging import shared_folder, stage

REFERENCES = 16
#: Anchors that one pass over the index compares with all rows; fewer if vectors are long.
ANCHORS = 10_000
ANCHOR_VALUES = 1 << 22
#: Rows whose common angle and norm ranges decide whether they are scored.
BLOCK = 256
#: What rounding may do to an angle, in radians.
SLACK = 1e-6
#: Scores of longer vectors wouldn't fit a 64-bit integer.
LONGEST = 2.0 ** 31
#: Below this, sums of products of whole numbers are exact in double precision.
EXACT = 2.0 ** 53

_INDEX = "cell int, angle double, row long, id long, label long, norm double, angles array<double>, vector array<double>"
_FOUND = "anchor long, slot int, id long, score long"


class Anchors(NamedTuple):
    """The anchors of a pass, a row each; ``low`` and ``high`` hold a window of scores per column."""

    row: np.ndarray
    label: np.ndarray
    norm: np.ndarray
    angles: np.ndarray
    vector: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """The lists of a column as rows of ``width``; shorter ones end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def angles_to(vectors: np.ndarray, norms: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Angles to the unit vectors ``references``; a right angle for zero vectors."""
    return np.arccos(np.clip(vectors @ references.T / np.where(norms > 0, norms, 1)[:, None], -1, 1))


def score_bounds(anchors: Anchors, angles: np.ndarray, norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest score that each anchor can have with any of the rows.

    By the triangle inequality of angles, two vectors are at least as far apart as their
    angles to a reference differ, and at most as far as those add up to, around either side.
    """
    nearest, farthest = angles.min(axis=0), angles.max(axis=0)
    least = np.maximum(anchors.angles - farthest, nearest - anchors.angles).max(axis=1) - SLACK
    most = np.minimum(anchors.angles + farthest, 2 * np.pi - anchors.angles - nearest).min(axis=1) + SLACK
    high, low = np.cos(np.clip(least, 0, np.pi)), np.cos(np.clip(most, 0, np.pi))
    high *= np.where(high > 0, norms.max(), norms.min()) * anchors.norm
    low *= np.where(low > 0, norms.min(), norms.max()) * anchors.norm
    rounding = 1 + 1e-9 * norms.max() * anchors.norm
    return low - rounding, high + rounding


def best_rows(batches: Iterator[pa.RecordBatch], anchors: Anchors, same_label: bool, keep: int, block_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``keep`` best rows for each anchor and window: their scores (lowest long: none) and ids.

    Only rows of the anchor's label count, or only the others; never the anchor itself.
    """
    none = np.iinfo(np.int64).min
    scores = np.full((*anchors.low.shape, keep), none)
    ids = np.zeros_like(scores)
    for batch in batches:
        everything = {c: batch.column(c) for c in ("angles", "vector")}
        angles, vectors = _matrix(everything["angles"], anchors.angles.shape[1]), _matrix(everything["vector"], anchors.vector.shape[1])
        norm, label, number, row = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("norm", "label", "id", "row"))
        for start in range(0, len(norm), block_rows):
            block = start + np.argsort(number[start:start + block_rows], kind="stable")  # ties go to the smaller id
            lower, upper = score_bounds(anchors, angles[block], norm[block])
            open_to = (upper[:, None] >= np.maximum(anchors.low, scores[:, :, -1])) & (lower[:, None] <= anchors.high)
            chosen = np.flatnonzero(open_to.any(axis=1))
            if not len(chosen):
                continue
            a, b = anchors.vector[chosen], vectors[block]
            exact = anchors.norm[chosen].max() * norm[block].max() < EXACT
            products = (a @ b.T).astype(np.int64) if exact else a.astype(np.int64) @ b.astype(np.int64).T
            allowed = ((anchors.label[chosen, None] == label[block]) == same_label) & (anchors.row[chosen, None] != row[block])
            for w in range(anchors.low.shape[1]):
                fits = allowed & (products >= anchors.low[chosen, w, None]) & (products <= anchors.high[chosen, w, None])
                fits &= products >= scores[chosen, w, -1:]
                some = np.flatnonzero(fits.any(axis=1))
                if not len(some):
                    continue
                at = chosen[some]
                found = np.where(fits[some], products[some], none)
                order = np.argsort(-np.maximum(found, none + 1), axis=1, kind="stable")[:, :keep]
                both = np.concatenate([scores[at, w], np.take_along_axis(found, order, axis=1)], axis=1)
                names = np.concatenate([ids[at, w], number[block][order]], axis=1)
                order = np.lexsort((names, -np.maximum(both, none + 1)), axis=1)[:, :keep]
                scores[at, w], ids[at, w] = np.take_along_axis(both, order, axis=1), np.take_along_axis(names, order, axis=1)
    return scores, ids


def _index(rows: DataFrame, width: int, scale: float) -> DataFrame:
    """Store the scaled vectors with their angles to the references, neighbours side by side."""
    def scaled(column: pa.Array) -> np.ndarray:
        with np.errstate(over="ignore", invalid="ignore"):
            return np.floor(scale * _matrix(column, width))

    drawn = rows.orderBy(F.xxhash64("row")).limit(REFERENCES).select("vector").toArrow().column("vector").combine_chunks()
    references = scaled(drawn)
    lengths = np.linalg.norm(references, axis=1)
    usable = (lengths > 0) & (lengths < LONGEST)
    references = references[usable] / lengths[usable, None] if usable.any() else np.eye(1, width)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = scaled(batch.column("vector"))
            with np.errstate(over="ignore", invalid="ignore"):
                norms = np.linalg.norm(vectors, axis=1)
            fits = norms < LONGEST
            batch, vectors, norms = batch.filter(pa.array(fits)), vectors[fits], norms[fits]
            angles = angles_to(vectors, norms, references)
            lists = [pa.ListArray.from_arrays(pa.array(np.arange(len(m) + 1) * m.shape[1], pa.int32()), pa.array(m.ravel())) for m in (angles, vectors)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(angles.argmin(axis=1), pa.int32()), pa.array(angles.min(axis=1)), batch.column("row"), batch.column("id"), batch.column("label"),
                 pa.array(norms), *lists], names=["cell", "angle", "row", "id", "label", "norm", "angles", "vector"])

    measured = stage(rows.mapInArrow(measure, _INDEX), "angles")
    order = ["cell", "angle", "row"]
    return stage(measured.repartitionByRange(*order).sortWithinPartitions(*order), "angle-index")


def _search(index: DataFrame, anchors: Anchors, same_label: bool, keep: int, block_rows: int) -> DataFrame:
    """The best rows of the whole index for each anchor and window: ``anchor``, ``slot``, ``id``, ``score``, ``rank``."""
    context = index.sparkSession.sparkContext
    shared = context.broadcast(anchors)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        scores, ids = best_rows(batches, known, same_label, keep, block_rows)
        anchor, slot, _ = found = np.nonzero(scores > np.iinfo(np.int64).min)
        yield pa.RecordBatch.from_arrays(
            [pa.array(known.row[anchor]), pa.array(slot, pa.int32()), pa.array(ids[found]), pa.array(scores[found])], names=["anchor", "slot", "id", "score"])

    # As many tasks as cores, each with its own best rows, so that these don't grow with the index.
    best = index.coalesce(context.defaultParallelism).mapInArrow(scan, _FOUND)
    rank = F.row_number().over(Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id"))
    result = stage(best.withColumn("rank", rank).where(F.col("rank") <= keep), "best-rows")
    shared.destroy()
    return result


def mine(rows: DataFrame, anchors: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label", positives: int = 5,
         negatives: int = 10, least_percent: int = 30, most_percent: int = 90, scale: float = 256.0,
         block_rows: int = BLOCK, pass_anchors: int = ANCHORS) -> DataFrame:
    """For each anchor and each of its best positives, list the hardest negatives that aren't too hard.

    ``anchors`` is a condition on the columns of ``rows``.  Vectors are scaled and rounded down to
    whole numbers, so scores are exact.  Positives are the ``positives`` rows of the anchor's
    label with the highest scores; their negatives are the ``negatives`` rows of other labels with the
    highest scores among those between ``least_percent`` and ``most_percent`` of the positive's
    score.  Ties go to the smaller key.  Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null key or label, a null vector, or a null or non-finite component take no part,
    nor do scaled vectors longer than LONGEST.  Short vectors count as ending in zeros.  Repeated
    rows are rows of their own.  An anchor without positives or negatives gives no row.
    Other columns are not looked at.
    """
    values = F.col("vector")
    usable = ~F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    named = rows.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<double>").alias("vector"),
                        F.coalesce(anchors, F.lit(False)).alias("anchor")).dropna()
    named = stage(named.where(usable).withColumn("row", F.monotonically_increasing_id()), "vectors")
    width = max(1, named.agg(F.max(F.size("vector"))).first()[0] or 0)
    index = _index(named.select("row", "id", "label", "vector"), width, scale)
    chosen = stage(index.join(named.where("anchor").select("row"), "row", "left_semi"), "anchors")
    passes = -(-chosen.count() // max(1, min(pass_anchors, ANCHOR_VALUES // width)))
    folder = f"{shared_folder(rows.sparkSession)}/tidemark-steps/hard-negatives-{uuid.uuid4().hex}"
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    rows.sparkSession.createDataFrame([], schema).write.parquet(f"{folder}/pass=-1")
    for n in range(passes):
        part = chosen.where(F.pmod(F.xxhash64("row"), F.lit(passes)) == n).toArrow().combine_chunks()
        if not part.num_rows:
            continue
        columns = {c: part.column(c).combine_chunks() for c in part.column_names}
        known = Anchors(*(columns[c].to_numpy(zero_copy_only=False) for c in ("row", "label", "norm")),
                        _matrix(columns["angles"], len(columns["angles"][0])), _matrix(columns["vector"], width),
                        np.full((part.num_rows, 1), -(1 << 62)), np.full((part.num_rows, 1), 1 << 62))
        near = _search(index, known, True, positives, block_rows)
        # At most ``positives`` rows for each anchor of the pass.
        place = {row: i for i, row in enumerate(known.row.tolist())}
        low, high = np.full((part.num_rows, positives), 1), np.full((part.num_rows, positives), 0)
        for r in near.select("anchor", "rank", "score").toLocalIterator():
            at = place[r.anchor], r.rank - 1
            low[at], high[at] = -(-least_percent * r.score // 100), most_percent * r.score // 100
        far = _search(index, known._replace(low=low, high=high), False, negatives, block_rows)
        names = chosen.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id"))
        pairs = near.select("anchor", (F.col("rank") - 1).alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        listed = far.withColumnsRenamed({"id": "negative_id", "score": "negative_score"}).join(pairs, ["anchor", "slot"]).join(names, "anchor")
        listed.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").write.parquet(f"{folder}/pass={n}")
    return rows.sparkSession.read.schema(schema).parquet(folder).drop("pass")
