"""Text quality as a Bradley-Terry ranking.

Every document has one hidden strength, a weighted sum of its features; of two
documents the better one wins with the logistic chance of their difference.
The weights are learned from preference pairs, a good and a poor document each,
by logistic loss on feature differences.  The cut between the two lies at that
quantile of the strengths at which the share of poor documents ends.

All labelled documents are learned from, and every good one meets every poor
one.  A pair's loss depends on nothing but two strengths, so documents of about
equal strength are summed up in a cell, and the cells of both labels meet
instead of the pairs.  Sums are taken by Spark over the stored features; what
reaches the driver does not grow with the number of documents.

The features describe the form of a text in any language: how letters, digits,
signs and breaks follow each other, and how much it repeats itself.  Texts are
read whole; null is read as empty, and an empty text has a score like any other.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moneytrail.functions.quantiles import values_at_ranks
from moneytrail.sources.catalog import store_rows

#: Penalty on squared weights, against the mean loss of a pair.
PENALTY = 1 / 30_000
#: Cells of strengths and their width; the outermost hold all that is beyond.
CELLS, CELL = 512, 1 / 8
#: Scores from here on count as good.
CUT = 0.3

#: Kinds of characters: space, break, small letter, capital, digit, sentence mark, quote or bracket, other sign.
_KINDS = 8
_KIND = np.array(
    [
        1 if c == "\n" else 0 if c.isspace() else 3 if c.isupper() else 2 if c.isalpha() else 4 if c.isdigit() else 5 if c in ".,;:?" else 6 if c in "'\"()[]-" else 7
        for c in map(chr, range(0x250))
    ],
    np.int64,
)


def features(text: str | None) -> np.ndarray:
    """Shares of neighbouring kinds of characters, then measures of length and repetition."""
    text = text or ""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    kinds = np.where(codes < len(_KIND), _KIND[np.minimum(codes, len(_KIND) - 1)], 2)
    pairs = np.bincount(kinds[:-1] * _KINDS + kinds[1:], minlength=_KINDS**2) / max(1, len(kinds) - 1)
    words, lines = text.split(), text.split("\n")
    n = max(1, len(words))
    common = Counter(words)
    again = sum(map(str.__eq__, words, words[1:]))
    top = max(common.values(), default=0)
    length = sum(map(len, words)) / n
    measures = [np.log1p(len(words)), length, len(common) / n, top / n, again / n, 1 - len(set(lines)) / len(lines), np.log1p(len(lines))]
    return np.concatenate([np.sqrt(pairs), measures])


def _features_of(docs: DataFrame) -> Column:
    """The features that `measure_texts` stored, or those of `text`."""

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return texts.map(features)

    return F.col("text_features") if "text_features" in docs.columns else measured(F.coalesce("text", F.lit("")))


def measure_texts(docs: DataFrame) -> DataFrame:
    """Store `text_features` in place of `text`: learning and scoring then read no text, and joins move none."""
    return store_rows(docs.withColumn("text_features", _features_of(docs)).drop("text"))


@dataclass
class QualityModel:
    middle: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float = 0.0

    def scaled(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.middle) / self.spread, -8, 8)

    def strength(self, rows: np.ndarray) -> np.ndarray:
        return self.scaled(rows) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Strengths on a scale from 0 to 1 on which the cut between poor and good is `CUT`."""
        return 1 / (1 + np.exp(-np.clip(self.strength(rows) - self.cut, -30, 30)) * (1 - CUT) / CUT)


def _sum_rows(rows: DataFrame, measure: Callable[[np.ndarray, np.ndarray], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """Sum over all rows of what `measure` makes of the features `x` and labels `good` of some of them."""

    def sum_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            if batch.num_rows:
                x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)
                total += measure(x, batch.column("good").to_numpy(zero_copy_only=False))
        places = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"place": pa.array(places, pa.int32()), "part": total.ravel()[places]})

    summed = rows.mapInArrow(sum_part, "place int, part double").groupBy("place").agg(F.sum("part").alias("total")).toPandas()
    total = np.zeros(shape)
    total.ravel()[summed["place"].to_numpy(np.int64)] = summed["total"]
    return total


def _moments(x: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Number, sum and sum of squares of the rows of each label, poor ones first."""
    return np.stack([[np.full(x.shape[1], side.sum()), x[side].sum(axis=0), (x[side] ** 2).sum(axis=0)] for side in (~good, good)])


def _cells(model: QualityModel, scaled: np.ndarray, good: np.ndarray) -> np.ndarray:
    """The cell of each row's strength; those of good rows follow those of poor ones."""
    return np.clip((scaled @ model.weights) / CELL + CELLS / 2, 0, CELLS - 1).astype(np.int64) + CELLS * good


def _fit_pairs(rows: DataFrame, model: QualityModel) -> None:
    """Set the weights under which the good one of each pair wins, by Newton steps on the penalised mean loss of all pairs."""
    width = len(model.weights)

    def crowds(x: np.ndarray, good: np.ndarray) -> np.ndarray:
        """Number and summed features of the rows of each cell."""
        scaled = model.scaled(x)
        cells = _cells(model, scaled, good)
        order = np.argsort(cells, kind="stable")
        held, starts = np.unique(cells[order], return_index=True)
        out = np.zeros((2 * CELLS, width + 1))
        out[held] = np.add.reduceat(np.column_stack([np.ones(len(x)), scaled])[order], starts)
        return out

    for _ in range(25):
        met = _sum_rows(rows, crowds, (2 * CELLS, width + 1))
        n, sums = met[:, 0], met[:, 1:]
        strengths = sums @ model.weights / np.maximum(n, 1)
        lost = 1 / (1 + np.exp(np.clip(strengths[CELLS:, None] - strengths[:CELLS], -30, 30)))
        pairs = n[CELLS:].sum() * n[:CELLS].sum()
        bend = lost * (1 - lost) / pairs
        slope = (lost @ n[:CELLS] @ sums[CELLS:] - n[CELLS:] @ lost @ sums[:CELLS]) / pairs - PENALTY * model.weights
        curves = np.concatenate([n[CELLS:] @ bend, bend @ n[:CELLS]])

        def squares(x: np.ndarray, good: np.ndarray, curves: np.ndarray = curves) -> np.ndarray:
            scaled = model.scaled(x)
            return (scaled * curves[_cells(model, scaled, good)][:, None]).T @ scaled

        crossed = sums[CELLS:].T @ bend @ sums[:CELLS]
        curve = _sum_rows(rows, squares, (width, width)) - crossed - crossed.T + PENALTY * np.eye(width)
        step = np.linalg.solve(curve, slope)
        model.weights = model.weights + step
        if np.abs(step).max() < 0.01:
            break


def learn_quality(labelled: DataFrame) -> QualityModel:
    """Train on all rows of text, or text_features, and quality (1 good, 0 poor); other labels are left out.

    Without both labels there are no preferences, and every text gets the score at the cut.
    """
    known = labelled.where("quality in (0, 1)")
    rows = store_rows(known.select((F.col("quality") == 1).alias("good"), _features_of(known).alias("x")))
    width = len(features(""))
    moments = _sum_rows(rows, _moments, (2, 3, width))
    poor, good = moments[:, 0, 0].astype(int).tolist()
    if not poor or not good:
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width))
    _, middle, square = moments.sum(axis=0) / (poor + good)
    model = QualityModel(middle, np.maximum(np.sqrt(np.maximum(square - middle**2, 0)), 1e-3), np.zeros(width))
    _fit_pairs(rows, model)

    @F.pandas_udf("double")
    def strength(x: pd.Series) -> pd.Series:
        return pd.Series(model.strength(np.stack(x)) if len(x) else [], dtype=float)

    at = values_at_ranks(rows.select(strength("x").alias("v")), [poor - 1, poor], poor + good, accuracy=10_000, max_collect=20_000)
    model.cut = (at[poor - 1] + at[poor]) / 2
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 good, 0 poor) to documents with a `text` or `text_features`; such input columns are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(rows: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(np.stack(rows)) if len(rows) else [], dtype=float)

    return docs.withColumn("score", scored(_features_of(docs))).withColumn("predicted", (F.col("score") >= CUT).cast("int"))
