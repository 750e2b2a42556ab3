"""Token alignment against a plain version that encodes whole texts and compares all pairs of tokens."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from moneytrail.llm import alignment, queries
from moneytrail.llm.bpe import byte_letters, default_vocabulary
from tests.conftest import data_root

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def spans(labels):
    at, out = 0, []
    for label in labels:
        out.append((at, at + len(label)))
        at += len(label)
    return out


def expected(rows):
    """doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and the groups of every text."""
    a_side, b_side = Tokenizer.from_file(default_vocabulary()), SentencePieceProcessor(model_file=PIECES)
    a_side.encode_special_tokens = True
    letters = byte_letters()
    found, held = {}, Counter()
    for number, (doc_id, text) in enumerate(rows):
        a = a_side.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_side.encode(text or "")
        a_bytes = [bytes(letters[c] for c in a_side.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i) else b_side.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            found[number] = doc_id, [], [], [], ""
            continue
        a_spans, b_spans = spans(a_bytes), spans(b_bytes)
        links, first = [], 0
        for i, (start, end) in zip(a, a_spans, strict=True):
            while b_spans[first][1] <= start:
                first += 1
            at = first
            while at < len(b) and b_spans[at][0] < end:
                links.append((i, b[at]))
                at += 1
        groups = defaultdict(lambda: ([], []))
        shared = sorted({e for _, e in a_spans} & {e for _, e in b_spans})
        for side, ids, places in ((0, a, a_spans), (1, b, b_spans)):
            group = 0
            for i, (_, end) in zip(ids, places, strict=True):
                while shared[group] < end:
                    group += 1
                groups[group][side].append(str(i))
        held.update(set(links))
        found[number] = doc_id, a, b, links, ";".join(",".join(x) + "|" + ",".join(y) for _, (x, y) in sorted(groups.items()))
    best = defaultdict(int)
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    out = []
    for doc_id, a, b, links, groups in found.values():
        n_best = sum(held[link] == best[link[0]] for link in links)
        out.append((doc_id, len(a), len(b), groups.count("|"), len(links), n_best, sum(held[link] for link in links), groups))
    return sorted(out, key=repr)


def test_odd_texts(spark):
    texts = [None, "", " ", "  two  spaces ", "a\n  b\t c\r\n\r\nd", "don't we'll I'M", "<|endoftext|> <s> </s> <unk> <0x41>", "naïve 東京 🙂🙂  x  y", "has ▁ inside", "x" * 5000, "12345 6.7e-8 ::==!!", "\x00 \x1c a \x1f b\x85 c", "  ", "again again again", "again again again", "﻿mark é", "end \n"]
    rows = list(enumerate(texts)) + [(None, "no id"), (1, "same id")]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, slice int").repartition(3)
    for size in (alignment.SLICE, 120):
        found = alignment.rate_links(alignment.align_documents(docs, default_vocabulary(), PIECES, size))
        assert sorted([(r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in found.collect()], key=repr) == expected(rows)
    assert alignment.rate_links(alignment.align_documents(docs.limit(0), default_vocabulary(), PIECES)).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_query_over_landed_documents(spark, folder):
    root = data_root(folder)
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
    out = queries.document_token_alignment(spark, root)
    assert out.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    rows = [(*r[:-1], hashlib.sha256(r[-1].encode()).hexdigest() if r[-1] else "") for r in expected([tuple(d) for d in docs])]
    assert sorted((tuple(r) for r in out.collect()), key=repr) == sorted(rows, key=repr)


def test_segments_are_encoded_together():
    sides = alignment.byte_level_side(default_vocabulary()), alignment.piece_side(PIECES)
    segments = [f" word{i}" for i in range(500)] + [" end ", " \n", " odd▁sign", "  two spaces", " ", " last"]
    for side in sides:
        single, asked = side.encode(segments), []
        encode = side.encode
        side.encode = lambda texts, encode=encode, asked=asked: asked.append(len(texts)) or encode(texts)
        together = alignment.Encoded(side)
        together.add(segments)
        whole = [b"".join(side.labels[i] for i in ids) == text.encode() for ids, text in zip(single, segments, strict=True)]
        assert together.whole.tolist() == whole
        assert together.ids.tolist() == [i for ids, given in zip(single, whole, strict=True) if given for i in ids]
        assert together.lengths.tolist() == [len(ids) * given for ids, given in zip(single, whole, strict=True)]
        assert sum(asked) < len(segments) / 3
