"""The dataset manifest, exact copies and hard negatives against brute force, on small rows made up here."""

import hashlib
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm import exact_dedup, hard_negatives, merkle

DOCS = "doc_id long, text string, lang string, key string, tree string, position string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def make_docs(spark, texts, langs):
    return spark.createDataFrame([(i, t, langs[i % len(langs)], "a", None, "c") for i, t in enumerate(texts)], DOCS)


# -- manifest ---------------------------------------------------------------------------------


def whole_tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i:i + 2])) for i in range(0, len(levels[-1]), 2)])
    return levels


def path(levels, i):
    steps = []
    for nodes in levels[:-1]:
        run = i // 2 * 2
        steps.append(("".join(nodes[run:i]), "".join(nodes[i + 1:run + 2])))
        i //= 2
    return steps


@pytest.mark.parametrize("levels", [1, 2, 10])
def test_every_row_is_proven_by_the_digests_beside_its_path(spark, levels):
    docs = make_docs(spark, ["same", None, "", *[f"text {i}" for i in range(42)]], ["en", "en", None, "de", "en", "é"]).where("doc_id <> 3 or lang = 'de'")
    leaf = merkle.row_digest(F.col("doc_id"), F.col("text"))
    changed = F.when(F.col("doc_id") % 5 == 0, merkle.row_digest(F.col("doc_id"), F.lit("changed"))).otherwise(leaf)
    got = {r.doc_id: r for r in merkle.prove_rows(docs, "doc_id", "lang", leaf, changed, block_levels=levels).collect()}

    by_lang = {}
    for r in docs.orderBy("doc_id").collect():
        text = "-" if r.text is None else f"{len(r.text)}:{r.text}"
        by_lang.setdefault(r.lang, []).append((r.doc_id, sha(f"{len(str(r.doc_id))}:{r.doc_id}{text}")))
    langs = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: whole_tree([d for _, d in by_lang[lang]]) for lang in langs}
    top = whole_tree([trees[lang][-1][0] for lang in langs])
    assert len(got) == docs.count()
    for n, lang in enumerate(langs):
        for i, (doc_id, digest) in enumerate(by_lang[lang]):
            row = got[doc_id]
            assert (row.leaf, row.subroot, row.root) == (digest, trees[lang][-1][0], top[-1][0])
            assert [tuple(s) for s in row.proof] == path(trees[lang], i) + path(top, n)
            assert row.verified == (doc_id % 5 != 0) == (row.folded_root == row.root)


def test_manifest_of_one_row_repeated_rows_and_none(spark):
    one = make_docs(spark, ["x"], ["en"])
    leaf = merkle.row_digest(F.col("doc_id"))
    row = merkle.prove_rows(one, "doc_id", "lang", leaf).select("*", merkle.proof_digest(F.col("proof")).alias("p")).first()
    assert row.leaf == row.subroot == row.root == row.folded_root == sha("1:0")
    assert (row.proof, row.p, row.verified) == ([], sha(""), True)
    twice = merkle.prove_rows(one.union(one), "doc_id", "lang", leaf).collect()
    assert [r.root for r in twice] == [sha(sha("1:0") * 2)] * 2 and all(r.verified for r in twice)
    assert merkle.prove_rows(one.where("false"), "doc_id", "lang", leaf).count() == 0


# -- exact copies -----------------------------------------------------------------------------


@pytest.mark.parametrize("bucket_bytes", [exact_dedup.BUCKET_BYTES, 40])
def test_equal_texts_match_brute_force(spark, bucket_bytes):
    rng = random.Random(2)
    texts = [None, "", " \n\t", "a b", "ab", "a b", "a  b", "A b", "é é", *["copied text"] * 60, "copied  text", *[f"text {rng.randrange(40)}" for _ in range(90)], "long " * 5000]
    docs = make_docs(spark, texts, ["en"]).repartition(5)
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append(i)
    expected = {}
    for text, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(texts[i] or ""), i))
        expected |= {i: (keep, len(ids), i == keep, sha(text)) for i in ids}
    got = exact_dedup.equal_texts(docs, bucket_bytes=bucket_bytes).collect()
    assert len(got) == len(texts)
    assert {r.doc_id: tuple(r)[1:] for r in got} == expected


def test_of_repeated_rows_one_stays_and_an_empty_table_stays_empty(spark):
    docs = spark.createDataFrame([(1, "x"), (1, "x"), (None, "x"), (None, "y")], "doc_id long, text string")
    got = sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.equal_texts(docs).collect()), key=str)
    assert got == [(1, 1, 3, False), (1, 1, 3, True), (None, 1, 3, False), (None, None, 1, True)]
    assert exact_dedup.equal_texts(docs.where("false")).count() == 0


def test_texts_that_share_a_hash_are_told_apart_by_their_bytes():
    """The hashes are made up, so that different texts collide."""
    batches = [pa.record_batch({"key": [1, 1, 1], "text": ["a", "b", "a"]}), pa.record_batch({"key": [1, 2], "text": ["b", "b"]})]
    assert [b.column("chain").to_pylist() for b in exact_dedup._chain(iter(batches))] == [[0, 1, 0], [1, 0]]


def test_overfull_buckets_split_and_every_slot_has_a_bucket(spark):
    # Made-up hashes: most share their leading bits, one holds most bytes.
    keys = [(i << 56, 10) for i in range(8)] + [(-(i << 60), 10) for i in range(1, 4)] + [(5, 1000)] * 2
    bits, directory = exact_dedup.split_buckets(spark.createDataFrame(keys, "key long, size long"), bucket_bytes=500)
    slots = {r.slot: r.bucket for r in directory.collect()}
    assert sorted(slots) == list(range(1 << bits)) or set(slots) >= {(k % (1 << 64)) >> (64 - bits) for k, _ in keys}
    assert bits > math.ceil(math.log2(2110 / 500))
    assert len({slots[(k % (1 << 64)) >> (64 - bits)] for k, _ in keys}) > 2


# -- hard negatives ---------------------------------------------------------------------------


def clustered(rng, rows, width=6):
    centres = rng.standard_normal((4, width))
    return centres[rng.integers(0, 4, rows)] + 0.4 * rng.standard_normal((rows, width))


@pytest.mark.parametrize(("block", "anchors"), [(256, 10_000), (4, 7)])
def test_hard_negatives_match_all_pairs(spark, block, anchors):
    rng = np.random.default_rng(4)
    vectors = [v.tolist() for v in clustered(rng, 150)]
    vectors += [[0.0] * 6, vectors[0], vectors[0], vectors[0][:4], [], None, [1.0, None], [math.nan] * 6, [math.inf] * 6, [1e300] * 6]
    rows = [(i, v, int(rng.integers(0, 3)) if i % 31 else None, "x") for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, row string").repartition(3)
    usable = [(i, np.array([math.floor(256 * x) for x in v] + [0] * (6 - len(v))), label) for i, v, label, _ in rows
              if label is not None and v is not None and all(x is not None and math.isfinite(x) and abs(x) < 1e9 for x in v)]
    expected = []
    for a, va, la in usable:
        if a % 10:
            continue
        ranked = sorted((-int(va @ v), i, label) for i, v, label in usable if i != a)
        for s, p, _ in [r for r in ranked if r[2] == la][:5]:
            fitting = [r for r in ranked if r[2] != la and 30 * -s <= 100 * -r[0] <= 90 * -s][:10]
            expected += [(a, p, k, n, -s, -t) for k, (t, n, _) in enumerate(fitting, 1)]
    got = hard_negatives.mine(table, F.col("vec_id") % 10 == 0, block_rows=block, pass_anchors=anchors).collect()
    assert expected and sorted(map(tuple, got)) == sorted(expected)


def test_no_anchor_and_no_rows_give_nothing(spark):
    table = spark.createDataFrame([(1, [1.0], 1), (2, [1.0], 2)], "vec_id long, embedding array<double>, label int")
    assert hard_negatives.mine(table, F.lit(False)).count() == 0
    assert hard_negatives.mine(table.where("false"), F.lit(True)).count() == 0


def test_score_bounds_hold_for_every_row():
    rng = np.random.default_rng(1)
    a, b = np.floor(256 * clustered(rng, 40)), np.floor(256 * clustered(rng, 30))
    references = np.linalg.qr(rng.standard_normal((6, 6)))[0][:3]
    norm_a, norm_b = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
    angles = hard_negatives.angles_to(a, norm_a, references)
    anchors = hard_negatives.Anchors(np.arange(40), np.zeros(40), norm_a, angles, a, None, None)
    pruned = 0
    for i in range(30):
        low, high = hard_negatives.score_bounds(anchors, hard_negatives.angles_to(b[i:i + 1], norm_b[i:i + 1], references), norm_b[i:i + 1])
        assert (low <= a @ b[i]).all() and (a @ b[i] <= high).all()
        pruned += (high < 0).sum()
    assert pruned
