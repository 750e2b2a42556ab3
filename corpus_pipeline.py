"""Corpus preparation from raw documents to token ids.

`STAGES` names the stages in order.  Each is a function of (spark, docs, root):
`docs` is what the stage before kept, `root` the folder of landed tables.  All
but the last return documents with the columns they came with, whatever other
columns these are.

Rows that repeat another one's id or text count as copies, of which one stays;
documents without an id are compared like others.  A null text, or one without
a letter, has no language and goes in the first stage.  Very long texts are
handled whole, and an empty table stays empty.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneytrail.llm import bpe, contamination, language, near_duplicates, secrets
from moneytrail.llm.queries import secret_ledger
from moneytrail.sources.catalog import ensure_checkpoint_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a recognisable language; fill in `lang` where it is missing.

    If no document has a `lang` to learn from, all texts with a letter stay, and `lang` stays null.
    """
    model = language.learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify_languages(docs.select(F.struct("*").alias("doc"), "text"), model).where(F.col("lang_pred") != language.UNKNOWN)
    lang = F.coalesce("doc.lang", "lang_pred").alias("lang")
    return found.select(*(lang if c == "lang" else F.col("doc").getField(c).alias(c) for c in docs.columns))


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark.

    Items shorter than a window, such as "yes", stand in many clean documents;
    they are cut out of the texts instead.
    """
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    is_short = F.regexp_count("text", F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+")) < contamination.WINDOW
    kept = contamination.remove_contaminated(docs, benchmark.where(~is_short))
    short = benchmark.where(is_short)
    return kept if short.isEmpty() else _with_length(contamination.cut_contaminated_spans(kept, short))


def _with_length(docs: DataFrame) -> DataFrame:
    """Documents whose `n_chars`, if they have one, is that of their text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets in the texts by a mark; texts that an earlier run has scanned are not scanned again."""
    return _with_length(secrets.redact(docs, secrets.scan_into_ledger(docs, secret_ledger(spark, root))))


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add token ids and their number, and whether they decode to the text again."""
    return bpe.encode_verified(docs, bpe.default_vocabulary())


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_copy),
    ("benchmark passages", drop_benchmark_passages),
    ("secrets", redact_secrets),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of `root`; what each keeps is stored in the shared checkpoint folder."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
