"""Count tokens with a unigram model, working out shared beginnings of words once."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

WORD_START = "▁"
REMEMBERED = 600_000
CHUNK_CHARS = 2 << 20


class Vocabulary(NamedTuple):
    """Pieces with their log probabilities; a character in no piece costs ``unknown`` for each UTF-8 byte."""

    pieces: dict[str, float]
    unknown: float


def vocabulary(pieces: Iterable[str]) -> Vocabulary:
    """Give pieces, most frequent first, probabilities that fall with the rank as words' do (Zipf's law)."""
    ranked = list(dict.fromkeys(p for p in pieces if p))
    weights = 1 / (np.arange(len(ranked)) + 2.7)
    scores = np.log(weights / max(weights.sum(), 1e-300))
    return Vocabulary(dict(zip(ranked, scores.tolist())), float(scores.min(initial=0.0)) - 10)


def sentencepiece_vocabulary(path: str | None = None) -> Vocabulary:
    """Pieces of a SentencePiece model file, by default piece_bpe_32k.model in the folder TOKENIZER_DIR names."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    usable = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
    usable.sort(key=lambda i: -model.get_score(i))
    return vocabulary(model.id_to_piece(i) for i in usable)


class PieceTrie:
    """The pieces by shared beginnings: each node is a dict of next characters, with the score of the piece that ends there under ""."""

    def __init__(self, pieces: dict[str, float]):
        self.root: dict = {}
        for piece, score in pieces.items():
            node = self.root
            for c in piece:
                node = node.setdefault(c, {})
            node[""] = score


def count_words(words: Iterable[str], trie: PieceTrie, unknown: float) -> dict[str, int]:
    """Tokens in the likeliest split of each word; of equal splits, the one with fewer tokens.

    Sorted, the words are a walk through their own trie: what a word shares with the one
    before keeps its forward scores and its half-read pieces, and only the rest is worked out.
    """
    root = trie.root
    best, tokens = [0.0], [0]
    reading: list[list] = [[]]
    before, counts = "", {}
    for word in sorted(words):
        shared = 0
        for x, y in zip(before, word):
            if x != y:
                break
            shared += 1
        del best[shared + 1:], tokens[shared + 1:], reading[shared + 1:]
        for end in range(shared, len(word)):
            c = word[end]
            score, count = best[end], tokens[end]
            top = fewest = None
            ahead = []
            for start, used, node in (*reading[end], (score, count, root)):
                node = node.get(c)
                if node is not None:
                    ahead.append((start, used, node))
                    if "" in node:
                        total = start + node[""]
                        if top is None or total > top or total == top and used + 1 < fewest:
                            top, fewest = total, used + 1
            width = len(c.encode("utf-8", "replace"))
            if top is None or score + width * unknown > top:
                top, fewest = score + width * unknown, count + width
            best.append(top)
            tokens.append(fewest)
            reading.append(ahead)
        counts[word] = tokens[len(word)]
        before = word
    return counts


def token_counts(docs: DataFrame, vocab: Vocabulary, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Count every whole text: ``key``, ``n_words`` and ``n_tokens``.

    Words end at white space and begin with the vocabulary's word mark.  Null and blank
    texts count 0.  Rows keep their number; other columns are not read.  Each task keeps
    the counts of at most REMEMBERED words besides those of the text at hand.
    """
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        trie = PieceTrie(vocab.pieces)
        for batch in batches:
            texts = batch.column(1)
            a = 0
            while a < len(texts):
                split, size = [], 0
                while a + len(split) < len(texts) and (size < CHUNK_CHARS or not split):
                    value = texts[a + len(split)].as_py() or ""
                    size += len(value)
                    split.append(value.split())
                new = set().union(*split) - known.keys()
                if len(known) + len(new) > REMEMBERED:
                    known, new = {}, set().union(*split)
                marked = count_words([WORD_START + w for w in new], trie, vocab.unknown)
                known.update((w[1:], n) for w, n in marked.items())
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(a, len(split)),
                    pa.array([len(s) for s in split], pa.int64()),
                    pa.array([sum(map(known.__getitem__, s)) for s in split], pa.int64()),
                ], names=[key, "n_words", "n_tokens"])
                a += len(split)

    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, n_words long, n_tokens long")
