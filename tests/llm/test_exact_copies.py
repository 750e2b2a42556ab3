"""Groups of equal texts against a dictionary of whole normalised texts."""

import hashlib
import re
from collections import defaultdict

import pytest

from moneytrail.llm import queries
from moneytrail.llm.exact_copies import ContentTable, drop_exact_copies, find_exact_copies
from tests.conftest import data_root


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((doc_id, text or ""))
    out = []
    for content, members in groups.items():
        keep = min(members, key=lambda m: (-len(m[1]), m[0] is None, m[0] or 0))[0]
        digest = hashlib.sha256(content.encode()).hexdigest()
        out += [(doc_id, keep, len(members), digest) for doc_id, _ in members]
    return sorted(out, key=repr)


def found(docs, **settings):
    rows = [(r.doc_id, r.keep_id, r.group_size, r.digest.hex()) for r in find_exact_copies(docs, **settings).collect()]
    return sorted(rows, key=repr)


def test_odd_texts_and_ids(spark):
    big = 2**60 + 1
    rows = [(5, "a b"), (3, "ab"), (4, "a\tb"), (big, "é x"), (big + 1, "é x"), (7, None), (8, ""), (9, " \n"), (None, "ab"), (2, "ab"), (2, "ab"), (11, "AB"), (12, "x" * 300_000), (13, "x" * 300_000 + " ")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, digest int").repartition(3)
    assert found(docs) == expected(rows)
    assert found(docs, table_bytes=200_000) == expected(rows)
    kept = find_exact_copies(docs).where("kept").collect()
    assert len(kept) == len({r[3] for r in expected(rows)})
    assert find_exact_copies(docs.limit(0)).count() == 0


def test_full_tables_spill_and_large_groups_stay_whole(spark):
    rows = [(i, f"text {i % 700}" if i % 3 else "the same") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    assert found(docs, table_bytes=20_000) == expected(rows)
    left = drop_exact_copies(docs)
    assert left.columns == docs.columns and left.count() == len({t for _, t in rows})


def test_equal_hashes_are_told_apart_by_content():
    table = ContentTable(1000)
    assert [table.number_of(7, c) for c in (b"a", b"b", b"a", b"c", b"b")] == [0, 1, 0, 2, 1]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_query_over_landed_documents(spark, folder):
    root = data_root(folder)
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
    out = queries.document_exact_copies(spark, root)
    assert out.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    rows = out.collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows), key=repr) == expected([tuple(d) for d in docs])
    assert all(r.kept == (r.doc_id == r.keep_id) for r in rows)
