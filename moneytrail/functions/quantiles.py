"""Exact and approximate quantiles without gathering a column in one task.

Spark's exact `percentile` aggregate keeps every value of the column in one
buffer for the final merge.  `exact_quantiles` instead brackets each wanted
rank with `percentile_approx` (whose rank error is at most n / accuracy),
counts the rows below each bracket in one pass, and collects only the distinct
values inside the brackets; a bracket that is still too large is narrowed again
on its own rows.  The result is the linearly interpolated quantile between the
two closest ranks, as `percentile` and DuckDB's `quantile_cont` define it.
"""

from __future__ import annotations

import math
from typing import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _clip(x: float) -> float:
    return min(1.0, max(0.0, x))


def _walk(sorted_counts: list[tuple[float, int]], below: int, rank: int) -> float:
    cum = below
    for value, count in sorted_counts:
        if cum + count > rank:
            return value
        cum += count
    raise ValueError("rank outside the collected bracket")


def place_among(value: Column, points: Sequence[float]) -> Column:
    """Where `value` lies among rising points: 2i + 1 at point i, 2i right before it, NULL for NULL.

    Hundreds of points would make a comparison for each of them a slow expression, so they are searched in batches.
    """
    rising = np.array(points, dtype=np.float64)

    @F.pandas_udf("int")
    def place(values: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(rising, values, "left") + np.searchsorted(rising, values, "right"))

    return F.when(value.isNotNull(), place(value.cast("double")))


def values_at_ranks(
    values: DataFrame, ranks: Sequence[int], n: int, accuracy: int, max_collect: int, depth: int = 0
) -> dict[int, float]:
    """Value at each 0-based rank of the single double column `v` (n rows)."""
    if n <= max_collect or depth >= 6:
        counts = [(r["v"], r["count"]) for r in values.groupBy("v").count().orderBy("v").collect()]
        return {r: _walk(counts, 0, r) for r in ranks}
    margin = 3.0 / accuracy
    fracs = sorted({_clip(r / n - margin) for r in ranks} | {_clip((r + 1) / n + margin) for r in ranks})
    approx = values.agg(F.percentile_approx("v", fracs, accuracy).alias("q")).first()["q"]
    at = dict(zip(fracs, approx))
    brackets = {r: (at[_clip(r / n - margin)], at[_clip((r + 1) / n + margin)]) for r in ranks}
    distinct = sorted(set(brackets.values()))
    points = sorted({x for b in distinct for x in b})
    place = place_among(F.col("v"), points)
    held = dict(values.groupBy(place.alias("place")).count().collect())
    at = {x: 2 * i + 1 for i, x in enumerate(points)}
    below = [sum(c for p, c in held.items() if p < at[lo]) for lo, _ in distinct]
    sizes = [sum(c for p, c in held.items() if at[lo] <= p <= at[hi]) for lo, hi in distinct]
    out: dict[int, float] = {}
    small = [(i, b) for i, b in enumerate(distinct) if sizes[i] <= max_collect]
    if small:
        inside = sorted({p for _, (lo, hi) in small for p in range(at[lo], at[hi] + 1)})
        counts = [(r["v"], r["count"]) for r in values.where(place.isin(inside)).groupBy("v").count().orderBy("v").collect()]
        for i, (lo, hi) in small:
            within = [(v, c) for v, c in counts if lo <= v <= hi]
            for r, b in brackets.items():
                if b == (lo, hi):
                    out[r] = _walk(within, below[i], r)
    for i, (lo, hi) in enumerate(distinct):
        if sizes[i] <= max_collect:
            continue
        sub = values.where((F.col("v") >= lo) & (F.col("v") <= hi))
        wanted = [r for r, b in brackets.items() if b == (lo, hi)]
        found = values_at_ranks(sub, [r - below[i] for r in wanted], sizes[i], accuracy, max_collect, depth + 1)
        for r in wanted:
            out[r] = found[r - below[i]]
    return out


def exact_quantiles(
    df: DataFrame, column: str, probs: Sequence[float], accuracy: int = 10_000, max_collect: int = 200_000
) -> list[float | None]:
    """Linearly interpolated quantiles of the non-NULL values of `column`."""
    values = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    n = values.count()
    if n == 0:
        return [None for _ in probs]
    positions = [p * (n - 1) for p in probs]
    ranks = sorted({int(math.floor(x)) for x in positions} | {int(math.ceil(x)) for x in positions})
    at = values_at_ranks(values, ranks, n, accuracy, max_collect)
    out = []
    for x in positions:
        lo, hi = int(math.floor(x)), int(math.ceil(x))
        out.append(at[lo] + (at[hi] - at[lo]) * (x - lo))
    return out


def approx_quantiles(df: DataFrame, column: str, probs: Sequence[float], accuracy: int = 1_000) -> DataFrame:
    """One row with approximate quantiles (rank error at most 1 / accuracy of the rows)."""
    return df.agg(F.percentile_approx(column, list(probs), accuracy).alias("q"))


def uniform_hash(*cols, seed: int = 0):
    """Repeatable uniform number in [0, 1) from the given columns and a seed."""
    h = F.xxhash64(*cols, F.lit(seed))
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)
