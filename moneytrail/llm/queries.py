"""Corpus jobs over a folder of landed tables: job(spark, root) returns one row per document or conversation.

Texts, spans and token ids are returned as digests, so that two runs can be
compared without storing the corpus twice.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moneytrail.llm import alignment, bpe, chat, contamination, exact_copies, language, licenses, near_duplicates, neighbours, quality, repeats, secrets, vector_codes
from moneytrail.sources.catalog import source_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _distinct_list(values: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(values)), ",")


def secret_ledger(spark: SparkSession, root: str) -> str:
    """Folder of the ledger of scanned contents that belongs to one folder of tables."""
    return f"{source_dir(spark, root)}/secret_ledger"


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts of the three basic kinds, their digest, and all spans.

    Contents that an earlier run over the same folder has scanned are not scanned again.
    """
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = secrets.report_findings(docs, secrets.scan_into_ledger(docs, secret_ledger(spark, root)))
    basic = ("assign", "access", "hex")

    def listed(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))), ",")

    def of_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda f: f["kind"].isin(*kinds))

    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in basic]
    return found.select("doc_id", *counts, F.sha2(listed(of_kind(*basic)), 256).alias("base_sha256"), listed(F.col("findings")).alias("spans"))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that stand in benchmark passages, and the benchmark items they come from."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = contamination.find_contamination(docs, _table(spark, root, "benchmark"))
    edges = F.transform("hits.spans", lambda place, i: F.when(i % 2 == 1, place).otherwise(-place))
    n_hit = F.aggregate(edges, F.lit(0).cast("long"), lambda a, b: a + b)
    return found.select(
        "doc_id",
        "hits.n_words",
        n_hit.alias("n_hit"),
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licences that every document names or quotes; the score is the best covered share of a template, 1 for a phrase."""
    found = licenses.scan_licences(_table(spark, root, "documents").select("doc_id", "text"))
    phrases, spans = F.col("licences.phrases"), F.col("licences.spans")
    return found.select(
        "doc_id",
        "licences.n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["start"]).alias("first_word"),
        F.array_max(phrases["start"]).alias("last_word"),
        _distinct_list(phrases["label"]).alias("base_labels"),
        _distinct_list(F.concat(phrases["label"], spans["label"])).alias("labels"),
        F.when(F.size(phrases) > 0, 1.0).otherwise(F.coalesce(F.array_max(spans["cover"]), F.lit(0.0))).alias("score"),
    )


def document_tokens(spark: SparkSession, root: str, vocabulary_file: str | None = None) -> DataFrame:
    """Token counts and digests of every document's token ids and of the text decoded from them.

    The default vocabulary is byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    file = vocabulary_file or bpe.default_vocabulary()
    encoded = bpe.encode_documents(_table(spark, root, "documents").select("doc_id", "text"), file, decode=True)
    return encoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and digest what a reader recovers from the formatted text and its loss mask."""
    back = chat.read_conversations(chat.format_conversations(turns))
    recovered = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned_texts", "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(recovered, 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents, chosen by id, is held out of the training."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.learn_languages(docs.where(~held_out))
    return language.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels, chosen by id, is held out of the training."""
    docs = quality.measure_texts(_table(spark, root, "documents").select("doc_id", "text"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = _table(spark, root, "labels").select("doc_id", "quality").where(~held_out)
    scored = quality.score_quality(docs, quality.learn_quality(docs.join(labels, "doc_id")))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = _table(spark, root, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    queries = vectors.where(F.col("vec_id") % 50 == 0).withColumnRenamed("vec_id", "query_id")
    return neighbours.nearest(queries, vectors)


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """The class of near duplicates of every document; one without copies, or without a text, is a class of its own."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    classes = near_duplicates.classify_copies(docs)
    return docs.select("doc_id").join(classes, "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of every document that stand in strings of 400 bytes with an equal elsewhere, and the digest of the rest."""
    docs = _table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    changed = repeats.remove_repeats(docs).select("doc_id", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
    whole = docs.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("text_sha256"))
    zero = F.lit(0).cast("long")
    return whole.join(changed, "doc_id", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", zero).alias("n_removed"),
        F.coalesce("n_spans", zero).alias("n_spans"),
        F.coalesce("kept_sha256", "text_sha256").alias("kept_sha256"),
    )


def document_exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """The group of equal texts of every document, and whether it is the one that stays."""
    found = exact_copies.find_exact_copies(_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def document_token_alignment(spark: SparkSession, root: str, byte_level_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how common its token pairs are.

    The default vocabularies are those in the folder that TOKENIZER_DIR names.
    """
    files = byte_level_file or bpe.default_vocabulary(), piece_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    aligned = alignment.align_documents(_table(spark, root, "documents").select("doc_id", "text"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = alignment.rate_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return found.select("doc_id", *alignment.COUNTS, "n_best", "count_sum", "groups_sha256")


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Product code of every embedding, its error, and the summed error of all embeddings with its label."""
    vectors = _table(spark, root, "embeddings").select("vec_id", "label", F.col("embedding").alias("vector"))
    codes, codebooks = vector_codes.learn_codes(vectors, order_by="vec_id")
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.codebook_digest(codebooks)).alias("codebooks_sha256")
    )
