"""Language identification from character n-grams.

Texts become TF-IDF weights of hashed runs of one to three characters.  A
multinomial logistic regression is trained on them with the follow-the-
regularised-leader rule under an elastic-net penalty, which leaves most weights
at zero; a temperature, fitted on rows that training did not see, turns its
outputs into calibrated probabilities.

Document frequencies are counted over all documents to learn from.  Training
takes at most `SAMPLE` documents per language, those with the smallest hashes
of their ids.  Texts are read whole.  A null text, or one without a letter, is
`und` with score 0, and so is every text if there was nothing to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneytrail.llm.samples import sample_labels

#: Hashed n-grams, documents per language to train on, passes over them.
WIDTH, SAMPLE, PASSES = 1 << 14, 1000, 3
#: Learning rate and its offset, absolute and squared penalty of the training rule.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.01
UNKNOWN = "und"

PREDICTION = "struct<lang_pred: string, score: double>"
_LETTER = regex.compile(r"\p{L}")
_MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
#: Characters up to U+024F that are no letters count as one space.
_FOLD = np.array([i if chr(i).isalpha() else 32 for i in range(0x250)], np.uint32)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of a text, and how often each stands in it."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    codes = np.where(codes < len(_FOLD), _FOLD[np.minimum(codes, len(_FOLD) - 1)], codes)
    codes = codes[np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])]
    counts = np.zeros(WIDTH, np.int64)
    mixed = np.zeros(len(codes), np.uint32)
    for size, factor in enumerate(_MIX):
        if len(codes) > size:
            mixed = (mixed[: len(codes) - size] ^ codes[size:]) * factor
            mixed ^= mixed >> np.uint32(15)
            counts += np.bincount(mixed & np.uint32(WIDTH - 1), minlength=WIDTH)
    found = np.flatnonzero(counts)
    return found, counts[found]


@dataclass
class LanguageModel:
    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = (1 + np.log(counts)) * self.rarity[found]
        return values / (np.sqrt((values**2).sum()) or 1.0)

    def probabilities(self, found: np.ndarray, values: np.ndarray) -> np.ndarray:
        logits = values @ self.weights[found] / self.temperature
        raised = np.exp(logits - logits.max())
        return raised / raised.sum()

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or text is None or not _LETTER.search(text):
            return UNKNOWN, 0.0
        found, counts = ngram_counts(text)
        chances = self.probabilities(found, self.features(found, counts))
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])

    def train(self, rows: list[tuple[np.ndarray, np.ndarray, int]]) -> None:
        """Fit the weights on most rows and the temperature on every fifth."""
        fitted = [r for i, r in enumerate(rows) if i % 5] or rows
        slopes, squares = np.zeros_like(self.weights), np.zeros_like(self.weights)
        for _ in range(PASSES):
            for found, values, label in fitted:
                error = self.probabilities(found, values)
                error[label] -= 1
                step = values[:, None] * error
                before = squares[found]
                after = before + step**2
                slopes[found] += step - (np.sqrt(after) - np.sqrt(before)) / ALPHA * self.weights[found]
                squares[found] = after
                z = slopes[found]
                self.weights[found] = -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((BETA + np.sqrt(after)) / ALPHA + L2)
        apart = [(v @ self.weights[f], label) for f, v, label in rows[::5]]

        def loss(temperature: float) -> float:
            return sum(np.logaddexp.reduce(z / temperature) - z[label] / temperature for z, label in apart)

        self.temperature = min(np.geomspace(0.05, 5, 60), key=loss)


def _document_frequencies(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents of a partition that hold each n-gram; their number stands at -1."""
    seen, n = np.zeros(WIDTH, np.int64), 0
    for part in parts:
        for text in part["text"]:
            seen[ngram_counts(text)[0]] += 1
        n += len(part)
    found = np.flatnonzero(seen)
    yield pd.DataFrame({"ngram": np.append(found, -1), "n": np.append(seen[found], n)})


def learn_languages(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Train on rows of doc_id, text and lang; rows with null text or lang are left out."""
    known = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    counted = known.select("text").mapInPandas(_document_frequencies, "ngram int, n long").groupBy("ngram").agg(F.sum("n").alias("n"))
    frequency = np.zeros(WIDTH + 1)
    for ngram, n in counted.collect():
        frequency[ngram] = n
    rarity = np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1

    chosen = sample_labels(known, "lang", sample)

    @F.pandas_udf("struct<found: array<int>, counts: array<int>>")
    def counts_of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([ngram_counts(t) for t in texts], columns=["found", "counts"])

    rows = known.join(chosen, "doc_id", "left_semi").select("doc_id", "lang", counts_of("text").alias("c"))
    rows = rows.select("doc_id", "lang", "c.*").toPandas()
    rows = rows.assign(order=pd.util.hash_array(rows["doc_id"].to_numpy())).sort_values(["order", "doc_id"])
    languages = sorted(rows["lang"].unique())
    model = LanguageModel(languages, rarity, np.zeros((WIDTH, len(languages))))
    place = {lang: i for i, lang in enumerate(languages)}
    if languages:
        model.train([(f, model.features(f, c), place[lang]) for lang, f, c in zip(rows["lang"], rows["found"], rows["counts"], strict=True)])
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score` to documents with a `text`; input columns of these names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(PREDICTION)
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    # Declared so, a later filter by language does not make Spark predict twice.
    once = predict.asNondeterministic()
    found = docs.drop("lang_pred", "score").withColumn("_language", once("text"))
    return found.select("*", "_language.*").drop("_language")
