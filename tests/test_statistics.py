"""Exact quantiles, rank counts and samples against brute force on built rows."""

import math
import random

import numpy as np
import pytest

from moneytrail.functions.quantiles import exact_quantiles


def test_exact_quantiles_match_numpy_with_ties_and_nulls(spark):
    rng = random.Random(7)
    values = [float(rng.randint(0, 50)) for _ in range(3000)] + [None] * 20 + [1e9, -1e9]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    probs = [0.0, 0.2, 0.5, 0.75, 0.987, 1.0]
    got = exact_quantiles(df, "v", probs, max_collect=100)
    want = np.quantile([v for v in values if v is not None], probs)
    assert all(math.isclose(g, w, abs_tol=1e-9) for g, w in zip(got, want))


def test_exact_quantiles_small_and_empty(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    assert exact_quantiles(df, "v", [0.75]) == [4.75]
    assert exact_quantiles(df.where("v > 100"), "v", [0.5]) == [None]


def test_many_quantiles_are_found_by_halving(spark):
    values = [float(i * 7919 % 5003 // 3) for i in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    probs = [i / 100 for i in range(101)]
    found = exact_quantiles(df, "x", probs, accuracy=1000, max_collect=700)
    assert found == pytest.approx(list(np.quantile(values, probs)))
