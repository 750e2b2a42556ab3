"""Removal of long strings that occur more than once, by suffix arrays in shards.

Every string of `LENGTH` bytes belongs to one anchor: of all runs of `CORE`
bytes inside it, the first with the lowest hash.  Equal strings have equal
anchors, so only passages around anchors that occur more than once can repeat.
Passages that are equal as a whole repeat as a whole.  The others, which lie
at the borders of repeats, are dealt by anchor to shards of bounded size; there
a suffix array, built by induced sorting, and its common prefixes show which
strings have an equal elsewhere.  An anchor with more passages than a shard
holds is split further: its strings are hashed and counted one by one.

Texts are read as UTF-8 bytes, null as empty.  Strings never cross documents,
overlaps count, and all strings are judged on the input.  `doc_id` identifies
a document.  Texts shorter than `LENGTH` bytes have nothing to remove.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneytrail.llm.suffixes import permuted_common_prefixes, suffix_array
from moneytrail.sources.catalog import cut_lineage

#: Bytes of a string that counts as repeated, and of the run inside it that anchors it.
LENGTH, CORE = 400, 200
#: Passages that a shard sorts together; each has 400 to 600 bytes.
SHARD = 6000

PASSAGES = "struct<anchor: array<bigint>, passage: array<bigint>, n: array<bigint>>"
_RANDOM = np.random.default_rng(11)
_VALUE = _RANDOM.integers(1 << 62, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE, _INVERSE = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_powers = {base: np.ones(1, np.uint64) for base in (_BASE, _INVERSE)}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """The first `n` powers of `base`, kept for the next text."""
    if len(_powers[base]) < n:
        _powers[base] = np.multiply.accumulate(np.append(np.uint64(1), np.full(n * 5 // 4, base)))
    return _powers[base][:n]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


class Strings:
    """Hashes of all strings of a text, from sums over its bytes."""

    def __init__(self, text: bytes):
        values = _VALUE[np.frombuffer(text, np.uint8)]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _power(_BASE, len(text)))])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * _power(_INVERSE, len(self.sums))[starts])


def passages(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The passages of a text: hash of the anchor, hash of the passage, and first and last start of a string in it."""
    n = len(text) - LENGTH + 1
    if n < 1:
        return (np.empty(0, np.int64),) * 4
    strings = Strings(text)
    starts = np.arange(len(text) - CORE + 1)
    cores = strings.hashes(starts, starts + CORE)
    # The lowest hash, then the first place, in every stretch of `width` cores: of what is left of its block and what the next begins with.
    width = LENGTH - CORE + 1
    keys = np.full(-(-len(cores) // width) * width, np.iinfo(np.uint64).max)
    keys[: len(cores)] = (cores >> np.uint64(32) << np.uint64(32)) | starts.astype(np.uint64)
    blocks = keys.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    anchors = (np.minimum(ahead[:n], behind[width - 1 : width - 1 + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    last = np.append(first[1:], n) - 1
    return cores[anchors[first]].astype(np.int64), strings.hashes(first, last + LENGTH).astype(np.int64), first, last


def _repeats_in_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """Starts of repeated strings in the passages that occur once, as ranges: start, end, start, end..."""
    texts = rows["bytes"].tolist()
    sizes = np.array([len(t) + 1 for t in texts])
    begins = np.cumsum(sizes) - sizes
    # Passages end with a 1, the whole with a 0; bytes stand above both.
    joined = np.frombuffer(b"\0".join(texts) + b"\0\0", np.uint8).astype(np.int64) + 2
    joined[np.append(begins[1:] - 1, len(joined) - 2)] = 1
    joined[-1] = 0
    order = suffix_array(joined)
    shared = permuted_common_prefixes(joined, order, 2 * LENGTH, border=1) >= LENGTH
    left = np.maximum(0, np.repeat(begins + sizes - 1, sizes) - np.arange(len(joined) - 1))
    whole = np.append(left >= LENGTH, False)
    linked = (shared & whole)[order]
    repeated = np.zeros(len(joined), bool)
    repeated[order] = linked | np.append(linked[1:], False)
    repeated &= whole
    own = [np.concatenate([[0], repeated[b : b + s], [0]]).astype(np.int8) for b, s in zip(begins, sizes, strict=True)]
    out = rows[["anchor", "passage"]].assign(starts=[np.flatnonzero(np.diff(flags)) for flags in own])
    return out[(rows["n"] == 1) & (out["starts"].map(len) > 0)]


def _single_strings(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every string of large anchors' passages by two hashes."""
    for part in parts:
        for row in part.itertuples(index=False):
            starts = np.arange(len(row.bytes) - LENGTH + 1)
            one, two = Strings(row.bytes), Strings(row.bytes[::-1])
            back = len(row.bytes) - starts
            yield pd.DataFrame({"anchor": row.anchor, "passage": row.passage, "n": row.n, "start": starts, "one": one.hashes(starts, starts + LENGTH).astype(np.int64), "two": two.hashes(back - LENGTH, back).astype(np.int64)})


def _repeats_of_large_anchors(bodies: DataFrame) -> DataFrame:
    strings = bodies.mapInPandas(_single_strings, "anchor long, passage long, n long, start int, one long, two long")
    twice = strings.groupBy("anchor", "one", "two").count().where("count > 1").drop("count")
    starts = strings.where("n = 1").join(twice, ["anchor", "one", "two"]).groupBy("anchor", "passage").agg(F.array_sort(F.collect_list("start")).alias("at"))
    return starts.select("anchor", "passage", F.flatten(F.transform("at", lambda s: F.array(s, s + 1))).alias("starts"))


def _cut(text: bytes, repeated: dict[int, np.ndarray | None]) -> tuple[np.ndarray, np.ndarray]:
    """Removed runs of a text, as starts and ends, from the repeated strings of its passages (None: all)."""
    depth = np.zeros(len(text) + 1, np.int64)
    _, own, first, last = passages(text)
    for passage, begin, end in zip(own.tolist(), first.tolist(), last.tolist(), strict=True):
        if passage in repeated:
            starts = repeated[passage]
            starts = np.array([0, end - begin + 1]) if starts is None else starts
            np.add.at(depth, begin + starts[::2], 1)
            np.add.at(depth, begin + starts[1::2] + LENGTH - 1, -1)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], (np.cumsum(depth) > 0).astype(np.int8)])))
    return edges[::2], edges[1::2]


def _sketch(texts: pd.Series) -> pd.DataFrame:
    """The distinct passages of each text, and how often each occurs in it."""
    rows = []
    for text in texts:
        anchors, own, _, _ = passages(text.encode())
        own, at, n = np.unique(own, return_index=True, return_counts=True)
        rows.append((anchors[at], own, n))
    return pd.DataFrame(rows, columns=["anchor", "passage", "n"])


def _bodies(texts: pd.Series, wanted: pd.Series) -> pd.Series:
    """The bytes of the wanted passages of each text."""
    out = []
    for text, asked in zip(texts, wanted, strict=True):
        raw = text.encode()
        _, own, first, last = passages(raw)
        at = {p: i for i, p in enumerate(own.tolist())}
        out.append([raw[first[at[p]] : last[at[p]] + LENGTH] for p in asked.tolist()])
    return pd.Series(out, dtype=object)


def _kept(texts: pd.Series, marks: pd.Series) -> pd.DataFrame:
    """What is left of each text without its repeated strings."""
    rows = []
    for text, found in zip(texts, marks, strict=True):
        raw = text.encode()
        starts, ends = _cut(raw, {m["passage"]: m["starts"] for m in found})
        kept = b"".join(raw[a:b] for a, b in zip([0, *ends], [*starts, len(raw)], strict=True))
        rows.append((kept, len(raw) - len(kept), len(starts)))
    return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame, shard: int = SHARD) -> DataFrame:
    """Documents that lose bytes: `doc_id`, `kept` (what remains, binary), `n_removed` bytes and `n_spans` removed runs.

    All others have no repeated string and stay as they are.
    """
    sketch, kept = F.pandas_udf(_sketch, PASSAGES), F.pandas_udf(_kept, "struct<kept: binary, n_removed: bigint, n_spans: bigint>")
    bodies_of = F.pandas_udf(_bodies, "array<binary>")
    texts = docs.select("doc_id", "text").where(F.octet_length("text") >= LENGTH)
    rows = texts.select("doc_id", sketch("text").alias("s")).select("doc_id", F.explode(F.arrays_zip("s.anchor", "s.passage", "s.n")).alias("p"))
    rows = rows.select("doc_id", "p.*")
    often = rows.groupBy("anchor").agg(F.sum("n").alias("often")).where("often > 1").select("anchor")
    suspects = cut_lineage(rows.join(often, "anchor"))
    near = cut_lineage(texts.join(suspects.select("doc_id").distinct(), "doc_id"))

    # One of each distinct passage stands for all in the comparison.
    kinds = suspects.groupBy("anchor", "passage").agg(F.sum("n").alias("n"), F.min("doc_id").alias("doc_id"))
    crowds = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    asked = kinds.join(crowds, "anchor").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "passage", "n", "kinds")).alias("asked"))
    bodies = near.join(asked, "doc_id").select("asked", bodies_of("text", "asked.passage").alias("bytes"))
    bodies = cut_lineage(bodies.select(F.explode(F.arrays_zip("asked", "bytes")).alias("b")).select("b.asked.*", "b.bytes"))
    shards = math.ceil(bodies.count() / shard * 4) + 1
    dealt = bodies.where(F.col("kinds") <= shard).groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard"))
    borders = dealt.applyInPandas(_repeats_in_shard, "anchor long, passage long, starts array<long>")
    borders = borders.union(_repeats_of_large_anchors(bodies.where(F.col("kinds") > shard)))

    whole = kinds.where("n > 1").select("anchor", "passage", F.lit(None).cast("array<long>").alias("starts"))
    marks = suspects.join(whole.union(borders), ["anchor", "passage"])
    marks = marks.groupBy("doc_id").agg(F.collect_list(F.struct("passage", "starts")).alias("marks"))
    return near.join(marks, "doc_id").select("doc_id", kept("text", "marks").alias("k")).select("doc_id", "k.*")
