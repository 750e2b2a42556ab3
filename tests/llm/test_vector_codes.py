"""Product codes against rounds that compare every part with every entry."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from moneytrail.llm import queries, vector_codes
from tests.conftest import data_root


def expected(rows):
    """Codes, errors and the codebook digest of (id, vector) rows whose vectors are all usable."""
    rows = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, np.floor(np.array(r[1], dtype=float) * 1024).tolist()))
    x = np.floor(np.array([v for _, v in rows], dtype=np.float64) * 1024).astype(np.int64)
    books, codes, errors = [], [], np.zeros(len(x), dtype=np.int64)
    for part in np.split(x, 4, axis=1):
        book = part[:256].copy()
        for turn in range(5):
            far = ((part[:, None, :] - book[None]) ** 2).sum(axis=2)
            nearest = far.argmin(axis=1)
            for entry in range(len(book)) if turn < 4 else ():
                if (nearest == entry).any():
                    book[entry] = part[nearest == entry].sum(axis=0) // (nearest == entry).sum()
        books += book.ravel().tolist()
        codes.append(nearest)
        errors += far.min(axis=1)
    digest = hashlib.sha256(",".join(map(str, books)).encode()).hexdigest()
    return [(i, "".join(f"{c:02x}" for c in code), int(e)) for (i, _), code, e in zip(rows, zip(*codes, strict=True), errors, strict=True)], digest


def test_assignment_by_balls_is_exact():
    draw = np.random.default_rng(3)
    clustered = draw.integers(-900, 900, (12, 8))[draw.integers(0, 12, 3000)] + draw.integers(-40, 40, (3000, 8))
    for points in (clustered, np.repeat(clustered[:5], 200, axis=0), clustered[:1], clustered * 90_000):
        tree = vector_codes.BallTree.grow(points)
        entries = np.concatenate([points[:30], points[:3], points[:40] + 1])
        codes, counts, sums = tree.assign(entries)
        right = ((tree.points[:, None, :] - entries[None]) ** 2).sum(axis=2).argmin(axis=1)
        assert (codes == right).all() and (counts == np.bincount(right, minlength=len(entries))).all()
        assert (sums == np.array([tree.points[right == e].sum(axis=0) for e in range(len(entries))])).all()
        assert (tree.points == points[tree.order]).all()
    assert len(vector_codes.BallTree.grow(clustered).balls) > 20


def test_odd_vectors(spark):
    draw = np.random.default_rng(4)
    good = [(i, draw.normal(size=8).round(3).tolist()) for i in range(300)] + [(2**60 + 1, [0.5] * 8), (None, [0.5] * 8), (None, [-0.5] * 8), (7, [100_000.0] * 8), (7, [0.0] * 8)]
    bad = [(-1, None), (-2, []), (-3, [1.0, None] * 4), (-4, [float("nan")] * 8), (-5, [float("inf")] * 8), (400, [1.0] * 12), (-6, [1.0] * 7), (-7, [1e30] * 8)]
    vectors = spark.createDataFrame([(*r, "old", "x") for r in good + bad], "vec_id long, vector array<double>, code string, trees string").repartition(3)
    codes, codebooks = vector_codes.learn_codes(vectors, "vec_id")
    assert codes.columns == ["vec_id", "trees", "code", "error"]
    rows, digest = expected(good)
    assert sorted(((r.vec_id, r.code, r.error) for r in codes.collect()), key=repr) == sorted(rows, key=repr)
    assert vector_codes.codebook_digest(codebooks) == digest
    codes, codebooks = vector_codes.learn_codes(vectors.where("vec_id < 0"), "vec_id")
    assert codes.count() == 0 and codebooks == []


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_query_over_landed_embeddings(spark, folder):
    root = data_root(folder)
    stored = spark.read.parquet(f"{root}/embeddings.parquet").collect()
    usable = [r for r in stored if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding)]
    rows, digest = expected([(r.vec_id, r.embedding) for r in usable])
    labels, by_label = {r.vec_id: r.label for r in usable}, Counter()
    for i, _, error in rows:
        by_label[labels[i]] += error
    out = queries.embedding_codes(spark, root)
    assert out.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, out.collect())) == sorted((i, code, error, by_label[labels[i]], digest) for i, code, error in rows)
