"""Tell a text's language with a bidirectional gated recurrent network over its bytes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import Texts, texts_of

WINDOW = 128
CONTEXT = 16
PAD = 256
BATCH = 2048
UNDETERMINED = "und"
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


class Reader(NamedTuple):
    """One direction: a row of gate inputs per byte, and the weights from state to gates."""

    inputs: np.ndarray
    states: np.ndarray


class Model(NamedTuple):
    languages: list[str]
    ahead: Reader
    back: Reader
    output: np.ndarray


def _soft(x: np.ndarray) -> np.ndarray:
    size = np.abs(x)
    size += 1
    return np.divide(x, size, out=size)


def _read(reader: Reader, symbols: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States after each symbol, as (time, text, unit); ``keep`` gets what training needs."""
    steps, texts = symbols.shape
    size = len(reader.states)
    h = np.zeros((texts, size), dtype=np.float32)
    out = np.empty((steps, texts, size), dtype=np.float32)
    for t in range(steps):
        x = reader.inputs.take(symbols[t], axis=0)
        u = h @ reader.states
        gates = _soft(x[:, :2 * size] + u[:, :2 * size])
        gates *= 0.5
        gates += 0.5
        hold, reset = gates[:, :size], gates[:, size:]
        new = _soft(x[:, 2 * size:] + reset * u[:, 2 * size:])
        if keep is not None:
            keep.append((h, gates, new, u[:, 2 * size:]))
        h = new + hold * (h - new)
        out[t] = h
    return out


def _learn(reader: Reader, symbols: np.ndarray, kept: list, grad: np.ndarray) -> Reader:
    """Gradients by backpropagation through time; ``grad`` is that of each state."""
    size = len(reader.states)
    d_states = np.zeros_like(reader.states)
    d_inputs = np.empty((*symbols.shape, 3 * size), dtype=np.float32)
    dh = np.zeros_like(grad[0])
    for t in range(len(symbols) - 1, -1, -1):
        h, gates, new, u = kept[t]
        hold, reset = gates[:, :size], gates[:, size:]
        dh = dh + grad[t]
        d_new = dh * (1 - hold) * (1 - np.abs(new)) ** 2
        slope = 0.5 * (1 - np.abs(2 * gates - 1)) ** 2
        d_gates = np.concatenate([dh * (h - new), d_new * u], axis=1) * slope
        d_inputs[t] = np.concatenate([d_gates, d_new], axis=1)
        through = np.concatenate([d_gates, d_new * reset], axis=1)
        d_states += h.T @ through
        dh = dh * hold + through @ reader.states.T
    flat, order = symbols.ravel(), np.argsort(symbols.ravel(), kind="stable")
    table = np.zeros_like(reader.inputs)
    seen, starts = np.unique(flat[order], return_index=True)
    table[seen] = np.add.reduceat(d_inputs.reshape(-1, 3 * size)[order], starts)
    return Reader(table, d_states)


def _probabilities(model: Model, symbols: np.ndarray) -> np.ndarray:
    """Probabilities as (language, time, text), of every symbol but the context at both ends."""
    inner = slice(CONTEXT, len(symbols) - CONTEXT)
    size, width = model.output.shape[0] // 2, model.output.shape[1]
    ahead = _read(model.ahead, symbols)[inner].reshape(-1, size)
    back = np.ascontiguousarray(_read(model.back, symbols[::-1])[::-1][inner]).reshape(-1, size)
    # States lie between -1 and 1, so the scores are too small to overflow.
    scores = np.exp((ahead @ model.output[:size] + back @ model.output[size:-1] + model.output[-1]).T)
    scores /= scores.sum(axis=0)
    return scores.reshape(width, -1, symbols.shape[1])


def _windows(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows over every text: first byte's place, place of the text's end, and text."""
    sizes = np.diff(texts.ends)
    count = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(sizes)), count)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    return texts.ends[:-1][owner] + nth * WINDOW, texts.ends[1:][owner], owner


def _symbols(data: np.ndarray, begins: np.ndarray, lows: np.ndarray, highs: np.ndarray, length: int) -> np.ndarray:
    """Bytes of each window with context, time first; PAD outside the text."""
    at = begins[None, :] + np.arange(-CONTEXT, length + CONTEXT)[:, None]
    inside = (at >= lows) & (at < highs)
    return np.where(inside, data[np.clip(at, 0, len(data) - 1)], PAD)


def pooled(model: Model, texts: Texts) -> np.ndarray:
    """Mean probabilities over all bytes of each text; zeros for an empty one."""
    begins, highs, owner = _windows(texts)
    total = np.zeros((len(texts.ends) - 1, len(model.languages)))
    for a in range(0, len(begins), BATCH):
        some = slice(a, a + BATCH)
        p = _probabilities(model, _symbols(texts.data, begins[some], texts.ends[owner[some]], highs[some], WINDOW))
        inside = begins[some] + np.arange(WINDOW)[:, None] < highs[some]
        np.add.at(total, owner[some], np.einsum("ltb,tb->bl", p, inside.astype(np.float32)))
    return total / np.maximum(1, np.diff(texts.ends))[:, None]


def fit(samples: list[tuple[str, bytes]], units: int = 8, steps: int = 150, batch: int = 128, window: int = 48, rate: float = 0.02,
        seed: int = 0) -> Model:
    """Train on (language, text) samples, each language equally often, by Adam."""
    rng = np.random.default_rng(seed)
    languages = sorted({x for x, _ in samples})
    width = len(languages)

    def weights(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) * 0.3).astype(np.float32)

    arrays = [weights(PAD + 1, 3 * units), weights(units, 3 * units), weights(PAD + 1, 3 * units), weights(units, 3 * units), weights(2 * units + 1, width)]
    model = Model(languages, Reader(*arrays[:2]), Reader(*arrays[2:4]), arrays[4])
    if width < 2:
        return model
    by_language = [[np.frombuffer(t, np.uint8) for x, t in samples if x == name] for name in languages]
    mean, square = [np.zeros_like(a) for a in arrays], [np.zeros_like(a) for a in arrays]
    inner = slice(CONTEXT, CONTEXT + window)
    for step in range(1, steps + 1):
        truth = rng.integers(0, width, batch)
        chosen = [by_language[k][rng.integers(len(by_language[k]))] for k in truth]
        ends = np.concatenate(([0], np.cumsum([len(c) for c in chosen])))
        begins = ends[:-1] + [rng.integers(0, max(1, len(c) - window + 1)) for c in chosen]
        symbols = _symbols(np.concatenate(chosen), begins, ends[:-1], ends[1:], window)
        seen = (symbols[inner] != PAD)[:, :, None]
        kept_ahead, kept_back = [], []
        ahead, back = _read(model.ahead, symbols, kept_ahead), _read(model.back, symbols[::-1], kept_back)
        both = np.concatenate([ahead, back[::-1], np.ones((*symbols.shape, 1), np.float32)], axis=2)[inner]
        scores = both @ model.output
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        error = scores / scores.sum(axis=2, keepdims=True)
        error[:, np.arange(batch), truth] -= 1
        error = (error * seen / seen.sum()).astype(np.float32)
        d_state = np.zeros((len(symbols), batch, 2 * units), dtype=np.float32)
        d_state[inner] = error @ model.output[:-1].T
        grads = [*_learn(model.ahead, symbols, kept_ahead, d_state[:, :, :units]),
                 *_learn(model.back, symbols[::-1], kept_back, d_state[::-1, :, units:]),
                 both.reshape(-1, 2 * units + 1).T @ error.reshape(-1, width)]
        for a, g, m, s in zip(arrays, grads, mean, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            a -= rate * (1 - 0.9 * step / steps) * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return model


def train(docs: DataFrame, per_language: int = 200, sample_chars: int = 2048, **options: float) -> Model:
    """Fit on about ``per_language`` labelled texts of each language, chosen by a hash of the text.

    Of each chosen text the sample takes ``sample_chars`` characters from a place that the
    hash decides; equal samples of a language count once, however often a text is repeated.
    Rows without text or lang are left out.
    """
    labelled = docs.where("text is not null and lang is not null and length(text) > 0").select("text", "lang")
    counts = labelled.groupBy("lang").count()
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 40))
    start = (F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - sample_chars, F.lit(1))) + 1).cast("int")
    rows = (labelled.join(F.broadcast(counts), "lang").where(draw < F.lit(float(per_language << 40)) / F.col("count"))
            .select("lang", F.substring("text", start, F.lit(sample_chars)).alias("text")).distinct().collect())
    return fit(sorted((r.lang, r.text.encode()) for r in rows), **options)


def predict(docs: DataFrame, model: Model, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """Read every whole text: the columns ``keep``, ``lang_pred`` and ``score``, the pooled probability.

    Null texts and texts without a letter are ``und`` with score 0, as is everything for a
    model without languages.  Rows keep their number; kept columns called lang_pred or score
    give way to the results.
    """
    keep = tuple(c for c in keep if c not in ("lang_pred", "score"))
    source = docs.select(*keep, docs[text].alias("_text"))
    schema = docs.select(*keep, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column(len(keep))):
                p = pooled(model, texts)
                best = p.argmax(axis=1) if model.languages else np.zeros(len(p), int)
                letters = np.concatenate(([0], np.cumsum(_LETTER[texts.data])))[texts.ends]
                known = letters[1:] > letters[:-1]
                for i in np.flatnonzero(~known):
                    whole = texts.data[texts.ends[i]:texts.ends[i + 1]].tobytes().decode("utf-8", "replace")
                    known[i] = any(c.isalpha() for c in whole)
                known &= bool(model.languages)
                names = [model.languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
                scores = [float(min(1.0, p[i, b])) if k else 0.0 for i, (b, k) in enumerate(zip(best, known))]
                yield pa.RecordBatch.from_arrays([*(batch.column(i).slice(texts.first, len(p)) for i in range(len(keep))), pa.array(names, pa.string()),
                                                  pa.array(scores, pa.float64())], names=[*keep, "lang_pred", "score"])

    return source.mapInArrow(run, schema)


def held_out(key: Column) -> Column:
    """The quarter of the rows kept for judging models, decided by the key alone."""
    return F.coalesce(F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))
