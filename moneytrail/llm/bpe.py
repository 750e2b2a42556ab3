"""Byte-pair encoding and decoding by a tokenization automaton.

The merge list is compiled into a deterministic automaton over tokens.  It
starts with one arc per byte and takes one gadget per merge: the gadget of
(u, v) adds an arc labelled uv beside every arc u that v could follow, and
closes arc v after u.  A token sequence is the merge list's own encoding of a
text exactly when the automaton accepts it, and every prefix of a word has one
accepted path, so a word is encoded left to right by arc look-ups.  Decoding
emits the bytes that label the arcs.

Null and empty texts encode to no tokens and decode to the empty text.  Texts
of any length are encoded whole.  Other columns are kept.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterator
from functools import partial

import pandas as pd
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Contractions, letters, numbers, other signs, trailing space: the words that byte-level vocabularies are built on.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Encoded words that a Python worker keeps at hand; the oldest half goes when it is full.
WORD_CACHE = 120_000
#: Texts that are encoded before their ids are handed on.
ENCODED_ROWS = 500
#: Looked-up arcs that a Python worker keeps at hand.
OPEN_ARCS = 120_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabulary files."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    shifted = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(shifted)}


class TokenAutomaton:
    """Deterministic automaton of a merge list; `encode_word` and `decode` read its tables."""

    def __init__(self, labels: dict[int, bytes], merges: list[tuple[int, int, int]], specials: dict[str, int]):
        """labels: bytes of each token; merges: (left, right, merged) in order; specials: texts that are one token."""
        self.labels = labels | {token: text.encode() for text, token in specials.items()}
        self.specials = specials
        self.born: dict[int, int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.closed: dict[tuple[int, int], int] = {}
        arcs = {label: token for token, label in labels.items() if len(label) == 1}
        for step, (left, right, merged) in enumerate(merges):
            if self._add_gadget(step, left, right, merged):
                arcs[labels[merged]] = merged
        self.arcs: dict[bytes, int | None] = {label[:n]: None for label in arcs for n in range(1, len(label))} | arcs
        self.sizes = {token: len(label) for label, token in arcs.items()}
        #: The longest other arc whose label begins the token's own.
        self.shorter: dict[int, int | None] = {}
        for label, token in arcs.items():
            begins = (self.arcs[label[:n]] for n in range(len(label) - 1, 0, -1))
            self.shorter[token] = next((other for other in begins if other is not None), None)
        self._open: dict[int, bool] = {}
        self._words: dict[str, bytes] = {}

    def _add_gadget(self, step: int, left: int, right: int, merged: int) -> bool:
        """Add the arc of one merge; False if no text can reach it."""
        if merged in self.born or (left, right) in self.closed or not self._may_follow(left, right):
            return False
        self.closed[left, right] = step
        self.born[merged], self.parts[merged] = step, (left, right)
        return True

    def _may_follow(self, first: int, second: int) -> bool:
        """Whether an arc `second` leaves the state after `first`.

        Both tokens are taken back through the gadgets that made them, newest
        first; the arc is closed if a merge across the border came before.
        """
        born, closed, parts = self.born, self.closed, self.parts
        before = len(closed) + 1
        while True:
            if closed.get((first, second), before) < before:
                return False
            made_first, made_second = born.get(first, -1), born.get(second, -1)
            if made_first > made_second:
                before, first = made_first, parts[first][1]
            elif made_second >= 0:
                before, second = made_second + 1, parts[second][0]
            else:
                return True

    def encode_word(self, word: bytes) -> list[int]:
        """Tokens of one word: the only accepted path over its bytes.

        The longest open arc is taken first, then the next shorter one.  Places
        from which no arc leads on are remembered, so each is left at most once.
        """
        find, sizes, shorter, is_open = self.arcs.get, self.sizes, self.shorter, self._open
        if (whole := find(word)) is not None:
            return [whole]
        end, at = len(word), 0
        tokens: list[int] = []
        dead: set[int] = set()
        while at < end:
            token = None
            for stop in range(at + 1, end + 1):
                if (longer := find(word[at:stop], -1)) == -1:
                    break
                token = token if longer is None else longer
            while True:
                if token is None:
                    dead.add(at)
                    token = tokens.pop()
                    at -= sizes[token]
                elif at + sizes[token] not in dead:
                    if not tokens:
                        break
                    pair = tokens[-1] << 32 | token
                    if (passes := is_open.get(pair)) is None:
                        if len(is_open) > OPEN_ARCS:
                            is_open.clear()
                        passes = is_open[pair] = self._may_follow(tokens[-1], token)
                    if passes:
                        break
                token = shorter[token]
            tokens.append(token)
            at += sizes[token]
        return tokens

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text as little-endian unsigned 32-bit integers."""
        pieces = [text]
        if self.specials:
            pattern = "|".join(regex.escape(s) for s in sorted(self.specials, key=len, reverse=True))
            pieces = regex.split(f"({pattern})", text) if regex.search(pattern, text) else pieces
        out = []
        for piece in pieces:
            if piece in self.specials:
                out.append(self.specials[piece].to_bytes(4, "little"))
                continue
            words = regex.findall(WORD_PATTERN, piece)
            known = self._words
            for word in set(words).difference(known) if len(words) > 1 else words:
                tokens = self.encode_word(word.encode())
                known[word] = struct.pack(f"<{len(tokens)}I", *tokens)
            out.extend(map(known.__getitem__, words))
            if len(known) > WORD_CACHE:
                for word in list(known)[: WORD_CACHE // 2]:
                    del known[word]
        return b"".join(out)

    def forget(self) -> None:
        """Empty the caches."""
        self._words, self._open = {}, {}

    def decode(self, ids: bytes) -> str:
        """Text whose bytes label the arcs of `ids`."""
        return b"".join(map(self.labels.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


def default_vocabulary() -> str:
    """Path of the default byte-level vocabulary; the variable TOKENIZER_DIR names its folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def compile_automaton(vocabulary_file: str) -> TokenAutomaton:
    """Compile a byte-level vocabulary in the JSON form of common tokenizer libraries."""
    with open(vocabulary_file, encoding="utf-8") as f:
        stored = json.load(f)
    letters, ids = byte_letters(), stored["model"]["vocab"]
    specials = {t["content"]: t["id"] for t in stored["added_tokens"]}
    labels = {i: bytes(letters[c] for c in token) for token, i in ids.items() if token not in specials}
    pairs = [m if isinstance(m, list) else m.split(" ") for m in stored["model"]["merges"]]
    return TokenAutomaton(labels, [(ids[a], ids[b], ids[a + b]) for a, b in pairs], specials)


class Tokenizer:
    """Column functions over one compiled automaton, whose size the vocabulary sets."""

    def __init__(self, spark: SparkSession, vocabulary_file: str):
        self._shared = spark.sparkContext.broadcast(compile_automaton(vocabulary_file))

    def encode(self, text: Column) -> Column:
        """Binary column of token ids, four little-endian bytes each."""
        shared = self._shared

        @F.pandas_udf("binary")
        def encoded(texts: pd.Series) -> pd.Series:
            return texts.map(shared.value.encode)

        return encoded(F.coalesce(text, F.lit("")))

    def decode(self, ids: Column) -> Column:
        shared = self._shared

        @F.pandas_udf("string")
        def decoded(encoded: pd.Series) -> pd.Series:
            return encoded.map(shared.value.decode)

        return decoded(ids)

    def encode_and_decode(self, text: Column) -> Column:
        """Struct of `token_ids` and the text `decoded` from them.

        One call does both: Spark would encode a second time for `decode(encode(text))` beside `encode(text)`.
        """
        shared = self._shared

        @F.pandas_udf("struct<token_ids: binary, decoded: string>")
        def both(texts: pd.Series) -> pd.DataFrame:
            ids = texts.map(shared.value.encode)
            return pd.DataFrame({"token_ids": ids, "decoded": ids.map(shared.value.decode)})

        return both(F.coalesce(text, F.lit("")))


def encode_documents(docs: DataFrame, vocabulary_file: str, decode: bool = False) -> DataFrame:
    """Add `token_ids` (binary), `n_tokens` and, if asked for, `decoded` to documents with a `text`.

    Columns of these names in the input are replaced.
    """
    tokenizer = Tokenizer(docs.sparkSession, vocabulary_file)
    if decode:
        both = tokenizer.encode_and_decode(F.col("text"))
        out = docs.withColumns({"token_ids": both["token_ids"], "decoded": both["decoded"]})
    else:
        out = docs.withColumn("token_ids", tokenizer.encode(F.col("text")))
    return out.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def _encode_and_verify(shared: Broadcast, schema: pa.Schema, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = shared.value
    for batch in batches:
        for at in range(0, batch.num_rows, ENCODED_ROWS):
            part = batch.slice(at, ENCODED_ROWS)
            texts = [text or "" for text in part.column("text").to_pylist()]
            ids = [automaton.encode(text) for text in texts]
            decodes = [automaton.decode(i) == text for i, text in zip(ids, texts, strict=True)]
            found = [pa.array(ids, pa.binary()), pa.array(decodes, pa.bool_()), pa.array([len(i) // 4 for i in ids], pa.int64())]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip([*part.columns, *found], schema, strict=True)], schema=schema)
    # The worker goes on to other work, which needs the room.
    automaton.forget()


def encode_verified(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Add `token_ids`, `decodes` (whether the ids give the text again) and `n_tokens`; a null text counts as empty.

    Columns of these names in the input are replaced.  Texts are handled a few
    at a time and decoded texts stay in the worker, so memory grows with the
    longest text alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(compile_automaton(vocabulary_file))
    docs = docs.drop("token_ids", "decodes", "n_tokens")
    schema = StructType([*docs.schema, *StructType.fromDDL("token_ids binary, decodes boolean, n_tokens long")])
    return docs.mapInArrow(partial(_encode_and_verify, shared, to_arrow_schema(schema)), schema)
