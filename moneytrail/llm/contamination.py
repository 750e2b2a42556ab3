"""Benchmark decontamination by a shared set of word windows.

Every benchmark item is cut into windows of ten consecutive words; an item of
fewer words is one window.  The hashes of all windows go to every task.  A
document's words are hashed in windows of the same lengths, hits in the hash
set are verified word by word, and every word inside a verified window counts
as hit.  Documents with hits, or only their hit passages, can then be removed.

Documents with null or empty text have no words and no hits.  Repeated
benchmark items count once by id; items without words or without an id match nothing.
A benchmark larger than `SHARED_BYTES` is worked through in parts of that
size, one pass over the documents for each, so no task ever holds more.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneytrail.llm.words import WORD, words_of
from moneytrail.sources.catalog import cut_lineage

WINDOW = 10
#: Most bytes of benchmark text that are sent to every task at once.
SHARED_BYTES = 32_000_000

HITS = "struct<n_words: bigint, spans: array<bigint>, items: array<string>>"
_MIX = np.uint64(0x9E3779B97F4A7C15)


class WindowSet:
    """Windows of a benchmark: their hashes to look up, their words to verify, and the items they come from."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        self.numbers: dict[bytes, int] = {}
        self.items: dict[bytes, set[str]] = {}
        hashes: dict[int, list[np.ndarray]] = {}
        for item, text in items:
            ids = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)], np.int32)
            if size := min(window, len(ids)):
                starts = np.arange(len(ids) - size + 1)
                hashes.setdefault(size, []).append(self._hashes(ids, starts, size))
                for start in starts:
                    self.items.setdefault(ids[start : start + size].tobytes(), set()).add(item)
        self.hashes = {size: np.unique(np.concatenate(parts)) for size, parts in hashes.items()}

    @staticmethod
    def _hashes(ids: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
        out = np.zeros(len(starts), np.uint64)
        for i in range(size):
            out = (out ^ ids[starts + i].astype(np.uint64)) * _MIX
        return out

    def scan(self, text: str | None) -> tuple[int, list[int], list[str]]:
        """Number of words, hit word runs as start, end, start, end..., and the items found."""
        words = words_of(text)
        n, get = len(words), self.numbers.get
        ids = np.fromiter((get(w, 0) for w in words), np.int32, n)
        known = np.concatenate([[0], np.cumsum(ids > 0)])
        depth, found = None, set()
        for size, hashes in self.hashes.items():
            if n < size:
                continue
            starts = np.flatnonzero(known[size:] - known[:-size] == size)
            if len(starts):
                own = self._hashes(ids, starts, size)
                starts = starts[hashes[np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)] == own]
            for start in starts.tolist():
                if (items := self.items.get(ids[start : start + size].tobytes())) is not None:
                    depth = np.zeros(n + 1, np.int64) if depth is None else depth
                    depth[start] += 1
                    depth[start + size] -= 1
                    found |= items
        if depth is None:
            return n, [], []
        inside = np.concatenate([[0], (np.cumsum(depth) > 0).astype(np.int8)])
        return n, np.flatnonzero(np.diff(inside)).tolist(), sorted(found)


def _parts(benchmark: DataFrame, size: int) -> Iterator[list[tuple[str, str]]]:
    """Items of the benchmark in parts of at most `size` bytes, or one item."""
    rows = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("string"), "text").distinct()
    part, held = [], 0
    for item, text in rows.toLocalIterator():
        if part and held + len(text) * 4 > size:
            yield part
            part, held = [], 0
        part.append((item, text))
        held += len(text) * 4
    yield part


def _merge(old: dict | None, n: int, spans: list[int], items: list[str]) -> tuple[int, list[int], list[str]]:
    """Hits of this pass joined with those of earlier ones."""
    if not old or not len(old["spans"]):
        return n, spans, items
    runs = sorted([*zip(old["spans"][::2], old["spans"][1::2], strict=True), *zip(spans[::2], spans[1::2], strict=True)])
    out: list[int] = []
    for start, end in runs:
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return n, out, sorted({*old["items"], *items})


def _scanner(windows: Broadcast) -> Callable:
    @F.pandas_udf(HITS)
    def scan(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([windows.value.scan(t) for t in texts], columns=["n_words", "spans", "items"])

    return scan


def _further_scanner(windows: Broadcast) -> Callable:
    @F.pandas_udf(HITS)
    def scan(texts: pd.Series, earlier: pd.DataFrame) -> pd.DataFrame:
        rows = [_merge(old, *windows.value.scan(t)) for t, old in zip(texts, earlier.to_dict("records"), strict=True)]
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return scan


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, shared_bytes: int = SHARED_BYTES, column: str = "hits") -> DataFrame:
    """Add `hits` to documents with a `text`: n_words, spans (hit runs of words: start, end, start, ...) and items.

    column: another name for it; an input column of that name is replaced.
    """
    out = None
    for part in _parts(benchmark, shared_bytes):
        windows = docs.sparkSession.sparkContext.broadcast(WindowSet(part, window))
        if out is None:
            out = docs.withColumn(column, _scanner(windows)("text"))
        else:
            out = cut_lineage(out).withColumn(column, _further_scanner(windows)("text", column))
    return out


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Documents without any benchmark window, with their own columns."""
    kept = find_contamination(docs, benchmark, window, column="_hits").where(F.size("_hits.spans") == 0)
    return kept.select(*docs.columns)


def cut_contaminated_spans(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """All documents, their texts without the benchmark passages; texts without hits stay as they are."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([without_words(t, s) for t, s in zip(texts, spans, strict=True)], dtype=object)

    found = find_contamination(docs, benchmark, window, column="_hits")
    text = F.when(F.size("_hits.spans") > 0, cut("text", "_hits.spans")).otherwise(F.col("text"))
    return found.withColumn("text", text).select(*docs.columns)


def without_words(text: str | None, spans: Sequence[int]) -> str | None:
    """`text` without the word runs start, end, start, end..., and without what stands between their words."""
    if text is None or not len(spans):
        return text
    raw, cuts = text.encode(), []
    places = [m.span() for m in WORD.finditer(raw)]
    for start, end in zip(spans[::2], spans[1::2], strict=True):
        cuts.append((places[start][0], places[end - 1][1]))
    kept, at = [], 0
    for start, end in cuts:
        kept.append(raw[at:start])
        at = end
    return b"".join([*kept, raw[at:]]).decode()
