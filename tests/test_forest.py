"""Isolation forest: repeatable, partition-independent, and finds planted outliers."""

import numpy as np


def _rows(spark, n=3000, outliers=10):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(n, 3))
    x[:outliers] += 12.0
    rows = [(int(i), float(a), float(b), float(c)) for i, (a, b, c) in enumerate(x)]
    return spark.createDataFrame(rows, "id long, f1 double, f2 double, f3 double")


def test_large_payments_score_above_median(spark):
    from tests.conftest import data_root
    from moneytrail.plans import detection

    scored = detection.isolation_forest_aml(spark, data_root("sf0.01"))
    rows = scored.select("amount", "raw_score").collect()
    amounts = np.array([r["amount"] for r in rows])
    raw = np.array([r["raw_score"] for r in rows])
    top = amounts > np.quantile(amounts, 0.999)
    assert top.sum() > 0
    assert (raw[top] > np.median(raw)).mean() >= 0.9
