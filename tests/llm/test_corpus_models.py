"""Copies, repeats and neighbours against brute-force versions; trained models on held-out rows."""

import math
import os
import random
from collections import Counter

import numpy as np

import corpus_pipeline
from moneytrail.llm import language, near_duplicates, neighbours, quality, repeats
from moneytrail.operators.graph import connected_components
from moneytrail.llm.suffixes import permuted_common_prefixes, suffix_array
from tests.conftest import data_root


def invented(draw, n):
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randrange(2, 7))) for _ in range(n))


def test_dart_signatures_estimate_weighted_similarity():
    elements, draw = np.arange(1, 401, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15), np.random.default_rng(1)
    a, b = draw.uniform(0.2, 3, 400), draw.uniform(0.2, 3, 400)
    b[:250] = a[:250]
    true = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    near = (near_duplicates.dart_signature(elements, a) == near_duplicates.dart_signature(elements, b)).mean()
    assert abs(near - true) < 5 * math.sqrt(true * (1 - true) / near_duplicates.COORDINATES)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (2, 1)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 160)}


def test_near_duplicates_are_one_class(spark):
    draw = random.Random(5)
    base, other = invented(draw, 300), invented(draw, 300)
    words = base.split()
    near = " ".join(words[:150] + ["changed"] + words[151:])
    far = " ".join(words[:150]) + " " + invented(draw, 150)
    rows = [(9, base), (3, near), (4, base.upper()), (5, far), (6, other), (7, None), (8, ""), (10, "?!"), (2, "?!"), (None, base), (11, "two words")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, class_id string")
    classes = dict(map(tuple, near_duplicates.classify_copies(docs).collect()))
    assert classes == {9: 3, 3: 3, 4: 3, 5: 5, 6: 6, 10: 2, 2: 2, 11: 11}
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {3, 5, 6, 7, 8, 2, 11}
    assert near_duplicates.classify_copies(docs.limit(0)).count() == 0


def test_repeated_and_missing_ids_are_kept_once(spark):
    draw = random.Random(11)
    twice, unnamed, other = (invented(draw, 50) for _ in range(3))
    rows = [(1, twice), (1, twice), (2, other), (2, unnamed), (None, unnamed), (None, unnamed), (None, None), (3, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in near_duplicates.keep_one_of_each(docs).collect()]
    assert sorted(t or "" for _, t in kept) == sorted(["", "", twice, unnamed, other])
    assert {(1, twice), (2, other), (None, None), (3, None)} <= set(kept)


def test_copies_that_only_their_original_resembles_are_one_class(spark, monkeypatch):
    draw = random.Random(9)
    words = invented(draw, 404).split()
    copies = []
    for _ in range(300):
        copy = words.copy()
        for place in draw.sample(range(5, 399), 6):
            copy[place] = invented(draw, 1) + "x"
        copies.append(" ".join(copy))
    original = " ".join(words)
    assert min(near_duplicates._similarity(original, c, False) for c in copies) >= 0.8
    docs = spark.createDataFrame([*enumerate(copies), (300, original), (301, invented(draw, 404))], "doc_id long, text string")
    # Small parts send the group through several blocks.
    for part in (near_duplicates.PART, 100):
        monkeypatch.setattr(near_duplicates, "PART", part)
        classes = dict(map(tuple, near_duplicates.classify_copies(docs).collect()))
        assert classes == {i: 0 for i in range(301)} | {301: 301}


def test_suffix_arrays_equal_sorting():
    draw = random.Random(6)
    for _ in range(500):
        text = [draw.randint(1, draw.choice([1, 2, 5])) for _ in range(draw.randrange(50))] + [0]
        expected = sorted(range(len(text)), key=lambda i: text[i:])
        order = suffix_array(np.array(text))
        assert order.tolist() == expected
        shared = permuted_common_prefixes(np.array(text), order, 100)
        for a, b in zip(expected, expected[1:]):
            assert text[a : a + shared[b]] == text[b : b + shared[b]]
            assert text[a + shared[b]] != text[b + shared[b]]


def brute_kept(texts, length):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i : i + length] for r in raw for i in range(len(r) - length + 1))
    out = []
    for r in raw:
        cut = {j for i in range(len(r) - length + 1) if seen[r[i : i + length]] > 1 for j in range(i, i + length)}
        out.append(bytes(b for i, b in enumerate(r) if i not in cut))
    return out


def test_repeats_equal_brute_force(spark):
    draw = random.Random(7)
    shared, other = invented(draw, 160), invented(draw, 110)
    texts = [invented(draw, draw.randrange(1, 60)) + shared[draw.randrange(80) :] + invented(draw, 40) for _ in range(25)]
    texts += [other, "é" + other, other[:399], other[1:401], "ab" * 700, "word " * 300, None, "", texts[0], invented(draw, 300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = {i: kept for i, (kept, t) in enumerate(zip(brute_kept(texts, repeats.LENGTH), texts)) if kept != (t or "").encode()}
    # The small shard sends common anchors the way of large ones.
    for shard in (repeats.SHARD, 3):
        found = {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs, shard).collect() if r.n_removed}
        assert found == expected
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_neighbours_equal_brute_force(spark):
    draw = np.random.default_rng(8)
    vectors = draw.normal(size=(400, 12)).round(2)
    vectors[50:90] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 12), (902, [math.nan] * 12), (903, [None] + [1.0] * 11), (904, [1.0, 2.0]), (905, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>")
    found = neighbours.nearest(table.withColumnRenamed("vec_id", "query_id"), table, k=4).collect()
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = (units @ units.T).round(12)
    expected = {}
    for i in range(400):
        others = [j for j in np.lexsort((np.arange(400), -near[i])).tolist() if j != i][:4]
        expected |= {(i, rank): j for rank, j in enumerate(others, 1)}
    assert {(r.query_id, r["rank"]): r.vec_id for r in found} == expected


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(data_root("sf0.01"), "documents.parquet")).select("doc_id", "text", "lang")
    model = language.learn_languages(docs.where("doc_id % 4 != 0"))
    found = language.identify_languages(docs.where("doc_id % 4 = 0"), model).toPandas()
    assert (found["lang"] == found["lang_pred"]).mean() > 0.97
    assert (model.weights == 0).mean() > 0.3
    odd = spark.createDataFrame([(None, "a"), ("", "b"), ("12 !?", "c")], "text string, score string")
    assert {tuple(r) for r in language.identify_languages(odd, model).collect()} == {(None, "und", 0.0), ("", "und", 0.0), ("12 !?", "und", 0.0)}
    assert language.learn_languages(docs.limit(0)).predict("text") == ("und", 0.0)


def test_documents_without_any_language_to_learn_from_stay(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "日本", None), (3, "12 !?", None), (4, None, None)], "doc_id long, text string, lang string")
    assert {(r.doc_id, r.lang) for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {(1, None), (2, None)}


def test_short_benchmark_items_drop_no_documents(spark, scratch_dir):
    passage = "é one two three four five six seven eight nine"
    root = os.path.join(scratch_dir, "short-items")
    spark.createDataFrame([(1, "yes"), (2, passage)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "Yes, it is."), (2, f"so {passage} ten"), (3, None)], "doc_id long, text string")
    kept = {r.doc_id: r.text for r in corpus_pipeline.drop_benchmark_passages(spark, docs, root).collect()}
    assert kept == {1: ", it is.", 3: None}


def test_quality_of_held_out_documents(spark):
    root = data_root("sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    model = quality.learn_quality(docs.where("doc_id % 4 != 0"))
    found = quality.score_quality(docs.where("doc_id % 4 = 0"), model).toPandas()
    assert (found["predicted"] == found["quality"]).mean() > 0.95
    odd = quality.score_quality(spark.createDataFrame([(None,), ("",)], "text string"), model).collect()
    assert odd[0].score == odd[1].score and 0 <= odd[0].score <= 1
    assert quality.learn_quality(docs.limit(0)).score(quality.features("x")[None])[0] == quality.CUT


def test_quality_is_learned_from_all_pairs_of_labelled_documents(spark):
    draw = random.Random(5)
    rows = [(i, invented(draw, draw.randrange(3, 30)) + "!" * draw.randrange(4), 0) for i in range(3300)]
    rows += [(i, invented(draw, draw.randrange(10, 60)) + "." * draw.randrange(3), 1) for i in range(3300, 3360)]
    model = quality.learn_quality(spark.createDataFrame(rows, "doc_id long, text string, quality int"))
    x, good = np.stack([quality.features(text) for _, text, _ in rows]), np.array([label == 1 for _, _, label in rows])
    assert np.allclose(model.middle, x.mean(axis=0))
    strengths = model.strength(x)
    assert (strengths < model.cut).sum() == 3300
    lost = 1 / (1 + np.exp(strengths[good][:, None] - strengths[~good]))
    scaled = model.scaled(x)
    slope = lost.mean(axis=1) @ scaled[good] / 60 - lost.mean(axis=0) @ scaled[~good] / 3300 - quality.PENALTY * model.weights
    assert np.abs(slope).max() < 1e-3
