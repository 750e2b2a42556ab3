"""Exact duplicates by Grace hash partitioning.

Two texts are equal when they agree in every character but white space.  Each
task first folds the copies among its own rows into one record, so a text that
a third of all rows repeat crosses the network once per task and not once per
row.  The records are then dealt by hash into spill partitions.  A partition
is read through an open-addressing table of bounded size that compares
complete contents; hashes alone decide nothing.  Records that find the table
full are spilled to the shared folder and dealt again by another hash, until
every partition fits its table.

A null text counts as empty, and all empty texts are copies of each other.
Rows with the same or no `doc_id` are rows of their own.  Texts of any length
are compared whole; one longer than a table has a table to itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from moneytrail.sources.catalog import store_rows

#: Characters that do not count: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = b" \t\n\v\f\r"
#: Bytes of distinct content that one table holds.
TABLE_BYTES = 32 << 20


class ContentTable:
    """Open-addressing hash table of distinct contents, numbered in order of arrival."""

    def __init__(self, most_bytes: int):
        self.most_bytes, self.bytes = most_bytes, 0
        self.slots = [-1] * 1024
        self.hashes: list[int] = []
        self.contents: list[bytes] = []

    def number_of(self, hashed: int, content: bytes) -> int:
        """Number of an equal content, added if it is new; -1 if it is new and the table is full."""
        mask = len(self.slots) - 1
        at = hashed & mask
        while (number := self.slots[at]) >= 0:
            if self.hashes[number] == hashed and self.contents[number] == content:
                return number
            at = (at + 1) & mask
        if self.contents and self.bytes + len(content) > self.most_bytes:
            return -1
        self.slots[at] = number = len(self.contents)
        self.hashes.append(hashed)
        self.contents.append(content)
        self.bytes += len(content) + 100
        if 2 * len(self.contents) > len(self.slots):
            self._grow()
        return number

    def _grow(self) -> None:
        self.slots = [-1] * (4 * len(self.slots))
        mask = len(self.slots) - 1
        for number, hashed in enumerate(self.hashes):
            at = hashed & mask
            while self.slots[at] >= 0:
                at = (at + 1) & mask
            self.slots[at] = number


def _rank(record: tuple) -> tuple:
    """Order of the rows that may stay: longest text, smallest id (null last), first row."""
    n_chars, doc_id, row = record
    return -n_chars, doc_id is None, 0 if doc_id is None else doc_id, row


def _batch(schema: pa.Schema, rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)


def _fold_own_copies(schema: pa.Schema, most_bytes: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row with the record it belongs to, and the records of this task's distinct contents."""
    row = TaskContext.get().partitionId() << 40
    table, records = ContentTable(most_bytes), []

    def folded() -> pa.RecordBatch:
        rows = ((None, keep[1], own, hashlib.sha256(c).digest(), c, keep[0], keep[2], n) for c, (own, n, keep) in zip(table.contents, records, strict=True))
        return _batch(schema, list(rows))

    for batch in batches:
        members = []
        for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            text = text or ""
            content = text.encode().translate(None, WHITE_SPACE)
            hashed = hash(content)
            number = table.number_of(hashed, content)
            if number < 0:
                yield folded()
                table, records = ContentTable(most_bytes), []
                number = table.number_of(hashed, content)
            mine = (len(text), doc_id, row)
            if number == len(records):
                records.append((row, 1, mine))
            else:
                own, n, keep = records[number]
                records[number] = own, n + 1, min(keep, mine, key=_rank)
            members.append((row, doc_id, records[number][0], None, None, None, None, None))
            row += 1
        yield _batch(schema, members)
    yield folded()


def _match_records(schema: pa.Schema, most_bytes: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every record with the totals of its content; records that find the table full come back with their content."""
    table, totals, matched = ContentTable(most_bytes), [], []
    for batch in batches:
        spilled = []
        for record in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            _, keep_id, own, digest, content, n_chars, keep_row, n = record
            number = table.number_of(int.from_bytes(digest[8:16], "little"), content)
            if number < 0:
                spilled.append(record)
                continue
            mine = (n_chars, keep_id, keep_row)
            if number == len(totals):
                totals.append((digest, n, mine))
            else:
                _, before, keep = totals[number]
                totals[number] = digest, before + n, min(keep, mine, key=_rank)
            matched.append((own, number))
        if spilled:
            yield _batch(schema, spilled)
    for at in range(0, len(matched), 10_000):
        rows = ((own, *totals[number]) for own, number in matched[at : at + 10_000])
        yield _batch(schema, [(None, keep[1], own, digest, None, keep[0], keep[2], n) for own, digest, n, keep in rows])


def find_exact_copies(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """The group of equal texts of every row of `docs` (doc_id, text).

    Returns one row per input row: doc_id, keep_id (the group's row with the
    longest text as written, then the smallest doc_id), group_size, kept (true
    for that one row) and digest, the SHA-256 of the text without white space.
    An empty table gives an empty one.
    """
    spark = docs.sparkSession
    ids = docs.schema["doc_id"].dataType
    # A row of `docs` has no digest; a record of equal texts has one, and its content until it is matched.
    schema = StructType([StructField("row", LongType()), StructField("doc_id", ids), StructField("record", LongType()), StructField("digest", BinaryType()), StructField("content", BinaryType()), StructField("n_chars", LongType()), StructField("keep_row", LongType()), StructField("n", LongType())])
    arrow = to_arrow_schema(schema)
    folded = store_rows(docs.select("doc_id", "text").mapInArrow(partial(_fold_own_copies, arrow, table_bytes), schema))
    open_records = folded.where(F.col("content").isNotNull())
    matched, turn = None, 0
    while n_bytes := open_records.agg(F.sum(F.octet_length("content") + 100)).first()[0]:
        n_parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * n_bytes // table_bytes + 1)
        dealt = open_records.repartition(n_parts, F.xxhash64("digest", F.lit(turn)))
        done = store_rows(dealt.mapInArrow(partial(_match_records, arrow, table_bytes), schema))
        closed = done.where(F.col("content").isNull())
        matched = closed if matched is None else matched.unionByName(closed)
        open_records, turn = done.where(F.col("content").isNotNull()), turn + 1
    matched = folded.limit(0) if matched is None else matched
    groups = matched.select("record", F.col("doc_id").alias("keep_id"), "keep_row", F.col("n").alias("group_size"), "digest")
    rows = folded.where(F.col("digest").isNull()).select("row", "doc_id", "record")
    return rows.join(groups, "record").select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "digest")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """`docs` without the rows that repeat another one's text; `doc_id` must name one row each."""
    return docs.join(find_exact_copies(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)
