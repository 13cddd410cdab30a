"""Corpus operators against brute force, on small rows made up here, odd ones included."""

import hashlib
import random
import re

import numpy as np
import pytest

from tidemark.llm import decontamination, language_id, mixing, ngram_join, repeated_passages, sharding, token_counts, toxicity, vector_dedup, warc

DOCS = "doc_id long, text string, source string, component string, node string"


def prose(rng, words, letters="abcdefghij"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: nulls, blanks, exact and near copies, shared passages and one long text."""
    rng = random.Random(5)
    base = [prose(rng, n) for n in (3, 12, 40, 60, 90, 200, 3000)]
    near = []
    for t in base[2:6]:
        words = t.split()
        for _ in range(3):
            changed = list(words)
            changed[rng.randrange(len(words))] = "changed"
            near.append(" ".join(changed))
    shared = prose(rng, 60)
    return [None, "", "  \n", "One", "one", *base, *near, base[3], base[3].upper(), f"{prose(rng, 20)} {shared} {prose(rng, 9)}", f"{shared} {prose(rng, 30)}", "ab" * 400]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None if i % 5 == 0 else "big" if i % 5 < 4 else "small", "x", "y") for i, t in enumerate(texts)], DOCS)


def components(ids, linked):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_similar_texts_match_all_pairs(docs, texts, words, percent):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i:i + words]) for i in range(len(w) - words + 1)} or ({tuple(w)} if w else set()))
    linked = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    expected = components(range(len(sets)), linked)
    got = ngram_join.similar_texts(docs, words=words, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), expected[i]) for i, s in enumerate(sets)}
    assert len(got) == len(sets)


def test_signatures_meet_for_every_similar_pair():
    rng = np.random.default_rng(3)
    for size in (10, 15, 27, 60, 150, 700):
        for _ in range(20):
            a = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
            drop = int(size * 2 / 19) // 2
            b = np.unique(np.concatenate([a[drop:], rng.integers(0, 2**63, drop).astype(np.uint64)]))
            shared = len(np.intersect1d(a, b))
            if 100 * shared >= 90 * (len(a) + len(b) - shared) and drop:
                assert len(np.intersect1d(ngram_join.signatures(a, 90), ngram_join.signatures(b, 90)))


def test_one_of_each_keeps_null_keys_and_drops_repeated_rows(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "A b c d e f"), (3, "other words"), (None, "a b c d e f"), (4, None)]
    kept = ngram_join.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id) for r in kept)) == ["1", "3", "4", "None"]


def test_removed_passages_match_all_windows(docs, texts):
    raw = [(t or "").encode() for t in texts]
    seen = {}
    for b in raw:
        for i in range(len(b) - 199):
            seen[b[i:i + 200]] = seen.get(b[i:i + 200], 0) + 1
    expected = {}
    for k, b in enumerate(raw):
        gone = np.zeros(len(b) + 1, dtype=int)
        for i in range(len(b) - 199):
            if seen[b[i:i + 200]] > 1:
                gone[i:i + 200] = 1
        kept = bytes(x for x, g in zip(b, gone) if not g)
        expected[k] = (len(b), int(gone.sum()), int((np.diff(np.concatenate(([0], gone))) == 1).sum()), hashlib.sha256(kept).hexdigest())
    got = repeated_passages.remove_repeats(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == expected


def test_large_groups_are_judged_over_all_blocks(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BLOCK", 2)
    rng = random.Random(1)
    shared = prose(rng, 80)[:300]
    rows = [(i, f"{prose(rng, 5)} {i}#{shared}#{i} {prose(rng, 5)}") for i in range(7)]
    got = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.n_removed for r in got} == {302}


def test_leaks_are_found_and_clean_texts_left(spark):
    rng = random.Random(9)
    item = prose(rng, 40)
    edited = " ".join([*item.split()[:-1], "end"])
    rows = [(1, f"{prose(rng, 50)} {item.upper()}! {prose(rng, 10)}"), (2, edited), (3, prose(rng, 300)), (4, None), (5, ""), (6, " ".join(item.split()[:20])), (None, prose(rng, 9))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (round(r.similarity, 3), r.first_word) for r in decontamination.find_leaks(docs, items).collect()}
    assert found == {(1, 7): (1.0, 50), (2, 7): (round(35 / 37, 3), 0)}
    assert {r.doc_id for r in decontamination.without_leaks(docs, items).collect()} == {3, 4, 5, 6, None}


def test_mix_reads_everything_and_respects_the_limit(docs):
    rows = mixing.mix(docs, max_repeats=3.0, block_tokens=500).collect()
    assert {r.doc_id for r in rows if r.mix_repeat == 0} == {r.doc_id for r in docs.collect()}
    assert max(r.mix_repeat for r in rows) <= 3
    assert len({(r.mix_block, r.mix_order) for r in rows}) == len(rows)


def test_exponent_meets_its_target():
    tokens = np.array([1000.0, 100.0, 10.0])
    a = mixing.exponent_for(tokens, max_repeats=4)
    assert (tokens[2] / tokens[0]) ** (a - 1) == pytest.approx(4)
    w = tokens ** mixing.exponent_for(tokens, entropy=0.9)
    w /= w.sum()
    assert -(w * np.log(w)).sum() == pytest.approx(0.9)


def test_shards_are_gapless_and_growth_moves_rows_only_to_the_new_one(spark):
    from pyspark.sql import functions as F

    topology = sharding.even_topology(12)
    df = spark.createDataFrame([(i,) for i in range(3000)] + [(None,), (5,)], "doc_id long")
    rows = sharding.shard_rows(df, "doc_id", topology).withColumn("grown", sharding.place(F.col("doc_id"), sharding.extended(topology))).collect()
    assert len(rows) == 3002
    for shard in range(12):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) > 150
    assert {r.grown for r in rows if r.grown != r.shard} == {12}


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((40, 16))
    vectors = [v.tolist() for v in np.concatenate([base, base[:20] + rng.standard_normal((20, 16)) * 0.15, base[:3]])]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], [1.0, 2.0]]
    x = np.array(vectors)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    rows = list(enumerate([*vectors, *odd]))
    linked = [(a, b) for a, b in zip(*np.nonzero(near)) if a != b] + [(len(rows) - 2, len(rows) - 1)]
    expected = components(range(len(rows)), linked)
    got = vector_dedup.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    links = [*(near.sum(axis=1) - 1).tolist(), 0, 0, 0, 0, 0, 1, 1]
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {i: (links[i], expected[i], expected[i] == i) for i, _ in rows}


def test_archives_return_every_payload(spark, out_dir):
    rows = [(3, "http://a.example/ü x", "<p>ü</p>"), (1, None, "<p>ü</p>"), (2, "u", None), (4, "u", ""), (5, "u", "z" * 200_000), (None, "u", "null key")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    names = []
    for run in ("a", "b"):
        folder = f"file://{out_dir}/{run}"
        warc.write_archives(pages, folder, shard_bytes=1000, file_bytes=600)
        names.append({(r.name, r.sha256) for r in spark.read.parquet(f"{folder}/manifest").collect()})
    assert names[0] == names[1] and len(names[0]) > 2
    got = {r.id: (r.record_type, r.refers_to, r.payload_bytes, r.payload) for r in warc.read_archives(spark, folder, with_payload=True).collect()}
    assert got == {None: ("response", None, 8, b"null key"), 1: ("response", None, 9, "<p>ü</p>".encode()), 2: ("response", None, 0, b""),
                   3: ("revisit", 1, 9, None), 4: ("revisit", 2, 0, None), 5: ("response", None, 200_000, b"z" * 200_000)}


def test_languages_of_unseen_texts(spark):
    rng = random.Random(4)
    letters = {"aa": "abcde", "bb": "vwxyz"}
    rows = [(i, prose(rng, 40, letters[k]), k) for i, k in enumerate(["aa", "bb"] * 40)] + [(100, None, "aa"), (101, "12 - 3", None), (102, prose(rng, 30, "abcde"), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs.where("doc_id < 60"), steps=60)
    got = {r.doc_id: r.lang_pred for r in language_id.predict(docs, model).collect()}
    assert got == {i: (k if i < 100 else {100: "und", 101: "und", 102: "aa"}[i]) for i, _, k in rows}


def test_gradients_match_small_steps():
    rng = np.random.default_rng(0)
    reader = language_id.Reader(rng.standard_normal((257, 9)), rng.standard_normal((3, 9)))
    symbols, grad = rng.integers(0, 5, (6, 2)), rng.standard_normal((6, 2, 3))
    kept = []
    language_id._read(reader, symbols, kept)
    exact = language_id._learn(reader, symbols, kept, grad)
    for array, slope in zip(reader, exact):
        for at in [(1, 0), (2, 4), (0, 8)]:
            array[at] += 1e-3
            up = (language_id._read(reader, symbols) * grad).sum()
            array[at] -= 2e-3
            down = (language_id._read(reader, symbols) * grad).sum()
            array[at] += 1e-3
            assert slope[at] == pytest.approx((up - down) / 2e-3, rel=0.02, abs=1e-3)


def test_toxic_texts_score_higher(spark):
    """The insults are made up for the test."""
    rng = random.Random(6)
    rows = [(i, prose(rng, 30) + (" you blorker " if i % 3 == 0 else " ") + prose(rng, 30), int(i % 3 == 0)) for i in range(240)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(labelled.where("doc_id < 180"), trees=3)
    unseen = labelled.where("doc_id >= 180").select("doc_id", "text").union(spark.createDataFrame([(999, None), (998, "")], "doc_id long, text string"))
    got = {r.doc_id: r for r in toxicity.score(unseen, model).collect()}
    assert all(got[i].predicted == t for i, _, t in rows[180:])
    assert 0 <= got[999].score == got[998].score < 0.3
    assert {r.predicted for r in toxicity.score(unseen, toxicity.train(labelled.where("toxic = 0"))).collect()} == {0}


def test_tokens_match_separate_words(docs, texts):
    vocab = token_counts.vocabulary(["▁", "a", "b", "ab", "▁a", "aba", "c", "de", "ef", "▁ab", "g", "h"])

    def alone(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            width = len(word[end - 1].encode())
            options = [(-(best[end - 1][0] + width * vocab.unknown), best[end - 1][1] + width)]
            options += [(-(best[i][0] + vocab.pieces[word[i:end]]), best[i][1] + 1) for i in range(end) if word[i:end] in vocab.pieces]
            score, count = min(options)
            best.append((-score, count))
        return best[-1][1]

    got = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts.token_counts(docs, vocab).collect()}
    assert got == {i: (len((t or "").split()), sum(alone("▁" + w) for w in (t or "").split())) for i, t in enumerate(texts)}


def test_empty_tables_stay_empty(spark, out_dir):
    none = spark.createDataFrame([], "doc_id long, text string, source string, lang string")
    assert ngram_join.similar_texts(none).count() == 0
    assert repeated_passages.remove_repeats(none).count() == 0
    assert mixing.mix(none).count() == 0
    assert sharding.shard_rows(none, "doc_id", sharding.even_topology(3)).count() == 0
    assert decontamination.find_leaks(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert language_id.predict(none, language_id.train(none)).count() == 0
    assert vector_dedup.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"file://{out_dir}/none")
    assert warc.read_archives(spark, f"file://{out_dir}/none").count() == 0
