"""Alignment of two tokenizers over the same texts.

One side is a byte-level BPE vocabulary, the other a sentence-piece BPE model
that puts a space before every text; both therefore encode a space and the
text.  Tokens of each side are intervals of the same bytes, so a merge as of
the start finds for each token start the token of the other side that covers
it.  Both directions together are all overlapping
pairs; ends that both sides share cut a text into groups.

How often two tokens meet is counted over the whole corpus.  Documents are
handled in slices of bounded text.  A slice lists its distinct pairs once, so
only these lists are counted and joined: a pair that every document holds
costs one row a slice, and no text is encoded twice.

Null and empty texts have no tokens, nor has a text that one side does not
give back byte for byte (such as one that holds U+2581).  Special tokens inside
texts are plain text.  Memory grows with the longest single text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType

from moneytrail.llm.bpe import byte_letters
from moneytrail.sources.catalog import store_rows

#: Characters of text that are aligned at once.
SLICE = 1_000_000
#: Segments after which a worker forgets the encoded ones and starts anew.
KNOWN_SEGMENTS = 300_000
#: Segments that are encoded in one piece.
RUN = 100
#: A space and what follows up to the next space behind a visible character; neither side has a token across that border.
SEGMENT = re.compile(r" [^ ]*(?:(?<!\S) [^ ]*)*")
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


class Side:
    """One tokenizer: how it encodes segments, and the bytes, length and written form of every id."""

    def __init__(self, labels: list[bytes], encode: Callable[[list[str]], list[list[int]]]):
        self.labels, self.encode = labels, encode
        self.sizes = np.array([len(label) for label in labels])
        names = np.array([str(i) for i in range(len(labels))], dtype=object)
        self.written = {sign: names + sign for sign in ",|;"}


class Encoded:
    """Segments that a worker has encoded with one side: their ids in one array, and where each one's begin."""

    def __init__(self, side: Side):
        self.side = side
        self.ids, self.lengths, self.whole = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, bool)

    def add(self, segments: list[str]) -> None:
        # No token crosses the border behind a visible character, so neighbours can be encoded together.
        loose = [at for i, s in enumerate(segments) if s[-1].isspace() for at in (i, i + 1)]
        runs = [segments[start:stop] for start, stop in pairwise(sorted({*range(0, len(segments), RUN), *loose, len(segments)}))]
        found: list[list[int] | None] = []
        whole = np.ones(len(segments), dtype=bool)
        at = 0
        for run, own in zip(runs, self._encode(["".join(run) for run in runs]), strict=True):
            if own is None:
                single = self._encode(run)
                whole[at : at + len(run)] = [s is not None for s in single]
                found += single
            else:
                found.append(own)
            at += len(run)
        ids = np.fromiter(chain.from_iterable(own for own in found if own), np.int32)
        # Segments that are not given back have no tokens here, as their texts have none.
        ends = np.cumsum(np.fromiter((len(s.encode()) for s in segments), np.int64, len(segments)) * whole)
        lengths = np.diff(np.searchsorted(np.cumsum(self.side.sizes[ids]), ends, "right"), prepend=0)
        self.ids, self.lengths, self.whole = (np.concatenate(pair) for pair in ((self.ids, ids), (self.lengths, lengths), (self.whole, whole)))
        self.starts = np.cumsum(self.lengths) - self.lengths

    def _encode(self, texts: list[str]) -> list[list[int] | None]:
        """The ids of each text; None if they do not give it back byte for byte."""
        label = self.side.labels.__getitem__
        return [ids if b"".join(map(label, ids)) == text.encode() else None for ids, text in zip(self.side.encode(texts), texts, strict=True)]

    def tokens(self, segments: np.ndarray, docs: np.ndarray) -> pd.DataFrame:
        """Tokens (id, doc, start, end) of a row of segments, each of the document `docs` tells."""
        lengths = self.lengths[segments]
        before = np.cumsum(lengths) - lengths
        ids = self.ids[np.arange(lengths.sum()) + np.repeat(self.starts[segments] - before, lengths)]
        ends = np.cumsum(self.side.sizes[ids])
        return pd.DataFrame({"id": ids, "doc": np.repeat(docs, lengths), "start": ends - self.side.sizes[ids], "end": ends})


class Encoder:
    """Both sides, and the segments that they have encoded so far."""

    def __init__(self, *sides: Side):
        self.sides = sides
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.encoded = [Encoded(side) for side in self.sides]

    def segment_numbers(self, segments: list[str]) -> np.ndarray:
        if len(self.numbers) > KNOWN_SEGMENTS:
            self._forget()
        fresh = list(dict.fromkeys(s for s in segments if s not in self.numbers))
        self.numbers.update(zip(fresh, range(len(self.numbers), len(self.numbers) + len(fresh)), strict=True))
        for encoded in self.encoded:
            encoded.add(fresh)
        return np.fromiter(map(self.numbers.__getitem__, segments), np.int64, len(segments))


def byte_level_side(file: str) -> Side:
    """A byte-level BPE vocabulary in JSON form."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    letters = byte_letters()
    labels = [b""] * tokenizer.get_vocab_size()
    for token, i in tokenizer.get_vocab().items():
        labels[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
    return Side(labels, lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)])


def piece_side(file: str) -> Side:
    """A sentence-piece BPE model whose pieces hold spaces only at their start."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any(re.search("[^▁]▁", piece) for piece in pieces):
        raise ValueError(f"{file} has pieces that reach across a space")
    labels = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
    space = [model.piece_to_id("▁")]
    # The model adds the first space itself, but not to nothing.
    return Side(labels, lambda texts: [ids or space for ids in model.encode([t[1:] for t in texts], num_threads=1)])


@cache
def _encoder(byte_level_file: str, piece_file: str) -> Encoder:
    return Encoder(byte_level_side(byte_level_file), piece_side(piece_file))


def overlapping_tokens(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers in `a` and `b` of all overlapping tokens; both cover the same bytes of the same documents, in order."""
    starts = [t["start"].to_numpy() for t in (a, b)]
    over_a, over_b = (np.searchsorted(other, one, "right") - 1 for one, other in (starts, starts[::-1]))
    # Tokens that start together were found from A's side.
    later = np.flatnonzero(starts[1] != starts[0][over_b])
    return np.concatenate([np.arange(len(a)), over_b[later]]), np.concatenate([over_a, later])


def _group_texts(sides: Sequence[Side], a: pd.DataFrame, b: pd.DataFrame, n_docs: int) -> tuple[np.ndarray, list[str]]:
    """Number of groups of every document, and the groups written as `a1,a2|b1;a3|b2,b3`."""
    ends = [t["end"].to_numpy() for t in (a, b)]
    is_end = np.zeros((2, max((e[-1] for e in ends if len(e)), default=0) + 1), dtype=bool)
    for side, own in zip(is_end, ends, strict=True):
        side[own] = True
    # A group ends with the tokens of both sides that end together.
    last_ones = [other[own] for own, other in zip(ends, is_end[::-1], strict=True)]
    groups = [np.cumsum(last) - last for last in last_ones]
    sizes = [np.bincount(g) for g in groups]
    before = [np.cumsum(n) - n for n in sizes]
    # A's tokens of a group stand before B's; each token brings the sign that follows it.
    texts = np.empty(len(a) + len(b), dtype=object)
    for token, side, ends_group, place, last in (
        (a, sides[0], last_ones[0], np.arange(len(a)) + before[1][groups[0]], "|"),
        (b, sides[1], last_ones[1], np.arange(len(b)) + (before[0] + sizes[0])[groups[1]], ";"),
    ):
        ids = token["id"].to_numpy()
        texts[place[~ends_group]] = side.written[","][ids[~ends_group]]
        texts[place[ends_group]] = side.written[last][ids[ends_group]]
    group_docs = a["doc"].to_numpy()[last_ones[0]]
    per_doc = np.bincount(a["doc"], minlength=n_docs) + np.bincount(b["doc"], minlength=n_docs)
    stops = np.cumsum(per_doc)
    return np.bincount(group_docs, minlength=n_docs), ["".join(texts[stop - n : stop])[:-1] for n, stop in zip(per_doc, stops, strict=True)]


def _planes(values: np.ndarray) -> bytes:
    """Small numbers as planes of equal bytes, which files and shuffles compress well."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(stored: bytes) -> np.ndarray:
    return np.frombuffer(stored, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int64)


def _align_slice(encoder: Encoder, texts: list[str | None]) -> dict[str, list]:
    """Counts, groups and links of the texts of one slice, and the slice's distinct pairs."""
    found = [SEGMENT.findall(" " + text) if text else [] for text in texts]
    docs = np.repeat(np.arange(len(texts)), [len(f) for f in found])
    segments = encoder.segment_numbers([s for f in found for s in f])
    broken = set(docs[~np.logical_and(*(e.whole[segments] for e in encoder.encoded))].tolist())
    if broken:
        return _align_slice(encoder, [None if i in broken else t for i, t in enumerate(texts)])
    a, b = (e.tokens(segments, docs) for e in encoder.encoded)
    n_a, n_b = (np.bincount(t["doc"], minlength=len(texts)) for t in (a, b))
    n_groups, groups = _group_texts(encoder.sides, a, b, len(texts))
    rows_a, rows_b = overlapping_tokens(a, b)
    link_docs = a["doc"].to_numpy()[rows_a]
    numbers, pairs = pd.factorize(a["id"].to_numpy(np.int64)[rows_a] << 32 | b["id"].to_numpy()[rows_b])
    own, times = np.unique(link_docs * max(len(pairs), 1) + numbers, return_counts=True)
    own_docs, own_pairs = own // max(len(pairs), 1), own % max(len(pairs), 1)
    stops = np.cumsum(np.bincount(own_docs, minlength=len(texts)))
    parts = [slice(start, stop) for start, stop in zip([0, *stops[:-1].tolist()], stops.tolist(), strict=True)]
    return {
        "n_a": n_a.tolist(),
        "n_b": n_b.tolist(),
        "n_groups": n_groups.tolist(),
        "n_links": np.bincount(link_docs, minlength=len(texts)).tolist(),
        "groups": groups,
        "links": [_planes(np.diff(own_pairs[p], prepend=0)) for p in parts],
        "times": [_planes(times[p]) for p in parts],
        "slice_pairs": [pairs.tolist()] + [None] * (len(texts) - 1),
        "slice_docs": [np.bincount(own_pairs, minlength=len(pairs)).tolist()] + [None] * (len(texts) - 1),
    }


def _align_batches(files: tuple[str, str], schema: pa.Schema, slice_size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoder, number = _encoder(*files), TaskContext.get().partitionId() << 32
    for batch in batches:
        texts = batch.column("text").to_pylist()
        start = size = 0
        for at, text in enumerate(texts):
            size += len(text or "") + 100
            if size > slice_size or at == len(texts) - 1:
                columns = _align_slice(encoder, texts[start : at + 1]) | {"doc_id": batch.column("doc_id")[start : at + 1], "slice": [number] * (at + 1 - start)}
                yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if isinstance(columns[f.name], list) else columns[f.name] for f in schema], schema=schema)
                start, size, number = at + 1, 0, number + 1


def align_documents(docs: DataFrame, byte_level_file: str, piece_file: str, slice_size: int = SLICE) -> DataFrame:
    """Token groups and links of every row of `docs` (doc_id, text).

    Returns doc_id, n_a, n_b, n_groups, n_links and `groups` (ids of both sides
    per group, as `a1,a2|b1;a3|b2,b3`; empty without tokens), and what
    `rate_links` reads: the slice, the row's links as numbers in the slice's
    list of pairs, and that list on the slice's first row.
    """
    fields = [StructField(c, LongType()) for c in COUNTS] + [StructField("groups", StringType()), StructField("links", BinaryType()), StructField("times", BinaryType())]
    lists = [StructField("slice_pairs", ArrayType(LongType())), StructField("slice_docs", ArrayType(IntegerType()))]
    schema = StructType([StructField("doc_id", docs.schema["doc_id"].dataType), *fields, StructField("slice", LongType()), *lists])
    return docs.select("doc_id", "text").mapInArrow(partial(_align_batches, (byte_level_file, piece_file), to_arrow_schema(schema), slice_size), schema)


def _rate_slice(columns: list[str], rows: pa.Table, pairs: pa.Table) -> pa.Table:
    """Sum the corpus counts over the links of each document of a slice."""
    order = np.argsort(pairs["number"].to_numpy())
    counts, best = pairs["n_docs"].to_numpy()[order], pairs["is_best"].to_numpy()[order]
    n_best, count_sum = [], []
    for links, times in zip(rows["links"].to_pylist(), rows["times"].to_pylist(), strict=True):
        own, n = np.cumsum(_from_planes(links)), _from_planes(times)
        n_best.append(int(n[best[own]].sum()))
        count_sum.append(int((n * counts[own]).sum()))
    return rows.select(columns).append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(count_sum, pa.int64()))


def rate_links(aligned: DataFrame) -> DataFrame:
    """Add to aligned documents how common their links are, over all of `aligned`.

    A pair's count is the number of documents that hold it.  `count_sum` adds
    the counts of all links of a document, `n_best` numbers its links whose
    count is the highest of their A token, ties included.  Other columns stay,
    but for those that only serve this step.
    """
    aligned = store_rows(aligned)
    columns = [c for c in aligned.columns if c not in {"links", "times", "slice", "slice_pairs", "slice_docs"}]
    listed = aligned.where(F.col("slice_pairs").isNotNull()).select("slice", F.posexplode(F.arrays_zip("slice_pairs", "slice_docs")).alias("number", "pair"))
    listed = listed.select("slice", "number", F.col("pair.slice_pairs").alias("pair"), F.col("pair.slice_docs").alias("docs"))
    counts = listed.groupBy("pair").agg(F.sum("docs").alias("n_docs"))
    # A token meets at most as many others as their vocabulary holds, so these windows are bounded.
    highest = F.max("n_docs").over(Window.partitionBy(F.shiftright("pair", 32)))
    rated = listed.join(counts.withColumn("is_best", F.col("n_docs") == highest), "pair").select(F.col("slice").alias("in_slice"), "number", "n_docs", "is_best")
    schema = StructType([aligned.schema[c] for c in columns] + [StructField("n_best", LongType()), StructField("count_sum", LongType())])
    rows = aligned.select(*columns, "links", "times", "slice").groupBy("slice")
    return rows.cogroup(rated.groupBy("in_slice")).applyInArrow(partial(_rate_slice, columns), schema)
