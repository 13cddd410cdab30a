"""Score texts for toxicity with boosted trees over dense features, calibrated by isotonic regression."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.staging import stage
from tidemark.llm.words import texts_of, words_of

#: Words for "you" and "your" in English, German, French and Spanish.
SECOND_PERSON = (
    "you", "your", "yours", "yourself", "du", "dich", "dir", "dein", "deine", "ihr", "euch", "tu", "te", "toi", "ton", "ta",
    "tes", "vous", "votre", "vos", "usted", "ustedes", "ti", "tus", "vosotros",
)
#: Digits and signs written in place of letters.
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}
FEATURES = (
    "lexicon_weight", "lexicon_density", "lexicon_hits", "strongest", "disguised_hits", "near_second_person", "second_person_density",
    "capitals", "shouted_words", "exclamations", "punctuation", "disguised_words", "log_length",
)
NEAR = 5

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_PLAIN = _LOWER.copy()
for _sign, _letter in LOOKALIKES.items():
    _PLAIN[ord(_sign)] = ord(_letter)
_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_SIGNED = _LETTERS.copy()
_SIGNED[[ord(c) for c in LOOKALIKES if c != "!"]] = True
_CAPITAL = np.zeros(256, dtype=bool)
_CAPITAL[65:91] = True
_MARK = np.zeros(256, dtype=bool)
_MARK[[ord(c) for c in "!?*#%&@$^~"]] = True


class Lexicon(NamedTuple):
    """Word hashes in order, with how much likelier each is in a toxic text (log odds)."""

    hashes: np.ndarray
    weights: np.ndarray


def _hash(words: list[str]) -> np.ndarray:
    hashes = [words_of(t, _LOWER, _LETTERS).hashes for t in texts_of(pa.array(words, pa.string()))]
    return np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)


def lexicon_of(labelled: DataFrame, size: int = 100) -> Lexicon:
    """The words most typical of toxic texts: log odds of containing the word, less two standard errors, above 0."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}]{2,40})"), F.lit(1)))
    counts = (labelled.select("toxic", F.explode(words).alias("word")).groupBy("word")
              .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")))
    totals = labelled.agg(F.coalesce(F.sum("toxic"), F.lit(0)).alias("bad"), F.coalesce(F.sum(1 - F.col("toxic")), F.lit(0)).alias("good")).first()
    odds = F.log((F.col("bad") + 0.5) / (totals.bad + 1)) - F.log((F.col("good") + 0.5) / (totals.good + 1))
    sure = odds - 2 * F.sqrt(1 / (F.col("bad") + 0.5) + 1 / (F.col("good") + 0.5))
    rows = counts.select("word", sure.alias("weight")).where("weight > 0").orderBy(F.desc("weight"), "word").limit(size).collect()
    hashes = _hash([r.word for r in rows])
    order = np.argsort(hashes)
    return Lexicon(hashes[order], np.array([r.weight for r in rows], dtype=float)[order])


def _weights(hashes: np.ndarray, lexicon: Lexicon) -> np.ndarray:
    if not len(lexicon.hashes):
        return np.zeros(len(hashes))
    at = np.minimum(np.searchsorted(lexicon.hashes, hashes), len(lexicon.hashes) - 1)
    return np.where(lexicon.hashes[at] == hashes, lexicon.weights[at], 0.0)


def _per_text(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0.0], np.cumsum(values, dtype=float)))[ends])


def features(docs: DataFrame, lexicon: Lexicon, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Dense features of every whole text, in the order of FEATURES; all 0 for an empty or null one."""
    kind = docs.schema[key].dataType.simpleString()
    second = np.sort(_hash(list(SECOND_PERSON)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column(1)):
                words = words_of(texts, _LOWER, _LETTERS)
                plain = words_of(texts, _PLAIN, _LETTERS)
                n = np.maximum(1, np.diff(words.firsts))
                size = np.maximum(1, np.diff(texts.ends))
                weight, hidden = _weights(words.hashes, lexicon), _weights(plain.hashes, lexicon)
                hits = weight > 0
                you = np.isin(words.hashes, second)
                owner = np.repeat(np.arange(len(n)), np.diff(words.firsts))
                near = np.zeros(len(hits), dtype=bool)
                for step in range(1, NEAR + 1):
                    same = owner[step:] == owner[:-step]
                    near[step:] |= hits[step:] & you[:-step] & same
                    near[:-step] |= hits[:-step] & you[step:] & same
                strongest = np.zeros(len(n))
                np.maximum.at(strongest, owner, weight)
                capital = np.concatenate(([0], np.cumsum(_CAPITAL[texts.data])))
                shouted = (capital[words.stops] - capital[words.starts] == words.stops - words.starts) & (words.stops - words.starts > 2)
                total_hits = _per_text(hits, words.firsts)
                columns = np.column_stack([
                    _per_text(weight, words.firsts), total_hits / n, total_hits, strongest,
                    np.maximum(0, _per_text(hidden > 0, plain.firsts) - total_hits),
                    _per_text(near, words.firsts), _per_text(you, words.firsts) / n,
                    _per_text(_CAPITAL[texts.data], texts.ends) / size, _per_text(shouted, words.firsts) / n,
                    _per_text(texts.data == ord("!"), texts.ends) / n, _per_text(_MARK[texts.data], texts.ends) / size,
                    np.maximum(0, np.diff(words.firsts) - np.diff(plain.firsts)) / n, np.log1p(np.diff(texts.ends)),
                ])
                flat = pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1, dtype=np.int32) * len(FEATURES)), pa.array(columns.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, len(n)), flat], names=[key, "features"])

    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, features array<double>")


class Model(NamedTuple):
    """Trees, and the calibration from their probability to the share of toxic texts."""

    lexicon: Lexicon
    trees: GBTClassificationModel | None
    raw: list[float]
    calibrated: list[float]


def train(labelled: DataFrame, trees: int = 20, depth: int = 3, lexicon_size: int = 100, seed: int = 7) -> Model:
    """Fit on rows of text and toxic (0 or 1); rows without either are left out.

    Two thirds of the rows, by a hash of the text, give the lexicon and the trees, the rest
    the calibration.  With one label only there are no trees, and every text scores the
    share of that label.
    """
    rows = stage(labelled.where("text is not null and toxic is not null").select("text", F.col("toxic").cast("int").alias("toxic")), "labelled")
    rest = F.pmod(F.xxhash64("text"), F.lit(3)) == 0
    fitted = rows.where(~rest)
    if {r.toxic for r in fitted.select("toxic").distinct().collect()} != {0, 1}:
        share = rows.agg(F.coalesce(F.avg("toxic"), F.lit(0.0))).first()[0]
        return Model(Lexicon(np.zeros(0, np.uint64), np.zeros(0)), None, [0.0], [float(share)])
    lexicon = lexicon_of(fitted, lexicon_size)
    ready = features(rows.withColumn("row", F.struct("toxic", rest.alias("rest"))), lexicon, "row")
    ready = stage(ready.select("row.*", "features"), "features").select("toxic", "rest", array_to_vector("features").alias("features"))
    model = GBTClassifier(labelCol="toxic", maxIter=trees, maxDepth=depth, stepSize=0.2, subsamplingRate=0.8, seed=seed, cacheNodeIds=False).fit(ready.where("not rest"))
    judged = model.transform(ready.where("rest")).select(vector_to_array("probability")[1].alias("raw"), "toxic")
    if judged.isEmpty():
        return Model(lexicon, model, [0.0, 1.0], [0.0, 1.0])
    curve = IsotonicRegression(featuresCol="raw", labelCol="toxic").fit(judged)
    return Model(lexicon, model, curve.boundaries.toArray().tolist(), curve.predictions.toArray().tolist())


def _calibrate(raw: Column, model: Model) -> Column:
    """Read the calibration curve at ``raw``, straight between its points."""
    xs, ys = model.raw, model.calibrated
    curve = F.when(raw <= xs[0], F.lit(ys[0]))
    for x0, y0, x1, y1 in zip(xs, ys, xs[1:], ys[1:]):
        if x1 > x0:
            curve = curve.when(raw <= x1, F.lit(y0) + (raw - x0) * ((y1 - y0) / (x1 - x0)))
    return curve.otherwise(F.lit(ys[-1]))


def score(docs: DataFrame, model: Model, key: str = "doc_id", threshold: float = 0.3) -> DataFrame:
    """Score every row: ``key``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on)."""
    if model.trees is None:
        scored = docs.select(key, F.lit(model.calibrated[0]).alias("score"))
    else:
        ready = features(docs, model.lexicon, key).select(key, array_to_vector("features").alias("features"))
        scored = model.trees.transform(ready).select(key, vector_to_array("probability")[1].alias("raw"))
        # A small share of the raw score keeps the order of texts that the curve makes equal.
        scored = scored.select(key, (0.98 * _calibrate(F.col("raw"), model) + 0.02 * F.col("raw")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
