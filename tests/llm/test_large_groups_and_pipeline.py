"""Paths that only large groups take, reached here with small bounds, and the pipeline on made-up rows."""

import os
import random
import re
from urllib.parse import unquote, urlparse

import numpy as np
import pytest

import corpus_pipeline
from tidemark.llm import decontamination, mixing, ngram_join, vector_dedup
from tests.llm.test_corpus_operators import components, prose


def test_blocks_of_a_large_cluster_lose_no_link(spark, monkeypatch):
    """Made-up chains of texts in which each is similar to the next, but not to all."""
    for name, bound in {"BLOCK": 4, "HUBS": 1, "SHARERS": 3}.items():
        monkeypatch.setattr(ngram_join, name, bound)
    rng = random.Random(8)
    texts = []
    for _ in range(3):
        words = prose(rng, 70).split()
        for step in range(14):
            words[step * 5] = f"new{step}"
            texts.append(" ".join(words))
    sets = [{tuple(w[i:i + 3]) for i in range(len(w) - 2)} for w in (re.split(" ", t.lower()) for t in texts)]
    linked = [(a, b) for a in range(len(sets)) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = components(range(len(sets)), linked)
    got = ngram_join.similar_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), words=3, percent=80).collect()
    assert {r.doc_id: r.component_id for r in got} == expected
    assert len(set(expected.values())) < len(texts) / 2


def test_split_trees_find_nearly_all_links(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "LEAF", 60)
    monkeypatch.setattr(vector_dedup, "BLOCK", 25)
    rng = np.random.default_rng(4)
    base = rng.standard_normal((500, 24))
    vectors = np.concatenate([base, base[:250] + rng.standard_normal((250, 24)) * 0.3])
    x = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    np.fill_diagonal(near, False)
    got = vector_dedup.similar_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")).collect()
    links = {r.vec_id: r.n_links for r in got}
    assert all(links[i] <= n for i, n in enumerate(near.sum(axis=1)))
    assert sum(links.values()) >= 0.9 * near.sum() > 300


def test_vectors_are_stored_once_however_many_trees_there_are(spark, monkeypatch):
    written = []
    stage = vector_dedup.stage

    def measured(df, name):
        staged = stage(df, name)
        written.extend(os.path.getsize(unquote(urlparse(f).path)) for f in staged.inputFiles())
        return staged

    monkeypatch.setattr(vector_dedup, "stage", measured)
    monkeypatch.setattr(vector_dedup, "LEAF", 100)
    vectors = np.random.default_rng(6).standard_normal((4000, 64)).astype(np.float32)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    assert vector_dedup.similar_vectors(rows).count() == len(vectors)
    assert sum(written) < 2 * vectors.nbytes


def test_short_items_are_found_where_they_are_the_whole_text(spark):
    docs = spark.createDataFrame([(1, "Two, words!"), (2, "here two words occur in a text"), (3, "two"), (4, " . ")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "two words"), (8, "..")], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.similarity) for r in decontamination.find_leaks(docs, items).collect()] == [(1, 7, 1.0)]


def test_a_mix_can_be_sharper_than_its_sources(spark):
    tokens = np.array([1000.0, 500.0, 100.0])
    w = tokens ** mixing.exponent_for(tokens, entropy=0.3)
    w /= w.sum()
    assert -(w * np.log(w)).sum() == pytest.approx(0.3)
    docs = spark.createDataFrame([(i, "a b c", "big" if i % 4 else "small", "x", 1) for i in range(400)],
                                 "doc_id long, text string, source string, _size string, _start long")
    with pytest.raises(ValueError, match="budget"):
        mixing.mix(docs, entropy=0.3)
    rows = mixing.mix(docs, entropy=0.3, budget=1600).collect()
    share = sum(r.mix_tokens for r in rows if r.source == "small") / sum(r.mix_tokens for r in rows)
    assert -(share * np.log(share) + (1 - share) * np.log(1 - share)) == pytest.approx(0.3, abs=0.03)
    assert {r["_size"] for r in rows} == {"x"}


def test_pipeline_keeps_clean_documents_and_removes_the_rest(spark, out_dir):
    """Made-up documents in two alphabets: a near copy, a benchmark item, and odd rows."""
    rng = random.Random(3)
    item = prose(rng, 30)
    rows = [(i, "web" if i % 3 else "books", "aa" if i % 2 else "bb", prose(rng, 60, "abcde" if i % 2 else "vwxyz")) for i in range(120)]
    copy = rows[1][3].rsplit(" ", 1)[0] + " end"
    rows += [(200, "web", "aa", copy), (201, None, "aa", f"{prose(rng, 20, 'abcde')} {item} {prose(rng, 20, 'abcde')}"), (202, "web", None, None),
             (203, "web", "aa", ""), (None, "web", "aa", prose(rng, 60, "abcde")), (3, *rows[3][1:])]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, text string").selectExpr("*", "length(text) n_chars", "'kept' score", "1 shingle")
    docs.write.parquet(f"{out_dir}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{out_dir}/benchmark.parquet")
    got = corpus_pipeline.run(spark, out_dir)
    assert got.columns == [*docs.columns, "shard", "slot"]
    kept = got.collect()
    assert {r.doc_id for r in kept} == {*range(120), None}
    assert {r.score for r in kept} == {"kept"}
    assert len({(r.shard, r.slot) for r in kept}) == len(kept)
