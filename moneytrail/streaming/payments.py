"""Structured Streaming versions of the payment cleaning, daily summary, queue and scoring.

* Cleaning reads landed payment files as a stream and handles each
  micro-batch in `foreachBatch` with built-in operators only: the silver
  rules (broadcast watch lists), quarantine, the batch job's survivor choice,
  and event-time dedupe state: the keys already emitted, partitioned by event
  date and read back only for dates at or after the watermark (greatest
  minute seen minus 4 days).  Rows behind the watermark are dropped as late.
  Output is written per batch id and the stream checkpoint records committed
  batches, so a restart neither repeats nor loses rows.
* The other streams clean the payments themselves unless they are given the
  folder `cleaned` that a running cleaning stream fills.
* The daily summary and the queue read the cleaned rows as a stream and upsert
  their tables in `foreachBatch`; a commit log keyed by batch id makes a
  re-executed batch a no-op.
* Scoring fits a forest and its population statistics on the stored silver
  table once, stores them, and applies them to each micro-batch.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from moneytrail import tables
from moneytrail.operators import features as feat
from moneytrail.operators import forest as iforest
from moneytrail.operators import marts
from moneytrail.operators import payments as pay
from moneytrail.operators import scoring
from moneytrail.functions.quantiles import exact_quantiles
from moneytrail.sources.catalog import (
    append_table,
    cut_lineage,
    lake_dir,
    new_stamp,
    newest_complete,
    read_table,
    replace_table,
    source_dir,
    source_key,
    source_table,
    store_rows,
    table_exists,
)

LATENESS = "4 days"
LATENESS_MS = 4 * 24 * 3600 * 1000

STREAM_COLUMNS = [
    "timestamp",
    "from_bank",
    "account",
    "to_bank",
    "account_1",
    "amount_received",
    "receiving_currency",
    "amount_paid",
    "payment_currency",
    "payment_format",
    "is_laundering",
    "is_cross_currency",
    "is_high_value_wire",
    "risk_flag",
]

STREAM_SCHEMA = StructType(
    [
        StructField("timestamp", TimestampNTZType()),
        StructField("from_bank", IntegerType()),
        StructField("account", StringType()),
        StructField("to_bank", IntegerType()),
        StructField("account_1", StringType()),
        StructField("amount_received", DoubleType()),
        StructField("receiving_currency", StringType()),
        StructField("amount_paid", DoubleType()),
        StructField("payment_currency", StringType()),
        StructField("payment_format", StringType()),
        StructField("is_laundering", IntegerType()),
        StructField("is_cross_currency", BooleanType()),
        StructField("is_high_value_wire", BooleanType()),
        StructField("risk_flag", BooleanType()),
    ]
)

SILVER_STREAM_DIR = "streams/silver_payments"
STATE_DIR = "streams/payment_keys"
QUARANTINE_STREAM_DIR = "streams/quarantine_payments"
SUMMARY_TABLE = "streams.daily_summary"
QUEUE_TABLE = "streams.investigation_queue"
QUEUE_STATS_TABLE = "streams.queue_stats"
ALERTS_DIR = "streams/payment_alerts"
MODEL_DIR = "models/payment_stream"


def checkpoint_location(spark: SparkSession, name: str, root: str = "") -> str:
    """Stable per-stream checkpoint folder, so a restarted run resumes where it stopped.

    It lives under the shared `spark.checkpoint.dir` when the session names
    one, else under the lake folder (never under a per-application folder).
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or f"{lake_dir(spark)}/_checkpoints"
    identity = hashlib.sha1(f"{root}|{lake_dir(spark)}".encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/streams/{name}-{identity}"


def read_payment_stream(
    spark: SparkSession, root: str, snapshot: str = "2022-10-01", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landed payment files of one snapshot, as a stream."""
    path = tables.table_path(root, "payments")
    schema = spark.read.parquet(path).schema
    # A one-character class makes the path a pattern, which the file stream
    # source accepts for a single landed file as well as for a folder.
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(path[:-1] + f"[{path[-1]}]")
    return stream.where(F.col("load_date") == F.lit(snapshot).cast("date"))


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except Exception:
        return False


def dedupe_against_state(spark: SparkSession, rows: DataFrame, state_path: str, batch_id: int) -> DataFrame:
    """Drop late rows and keys already emitted by earlier micro-batches.

    The event-time high-water mark is the greatest minute emitted before this
    batch; the watermark lies 4 days behind it.  Rows older than the
    watermark are late and dropped.  Earlier keys are kept as state,
    partitioned by event date, and only dates at or after the watermark are
    read, so state stays bounded by four days of keys.  Within the batch the
    survivor is chosen exactly as in the batch job.
    """
    best = pay.dedupe_payments(rows)
    if not _exists(spark, state_path):
        return best
    state = spark.read.parquet(state_path).where(F.col("batch_id") < batch_id)
    high = state.agg(F.max("timestamp")).first()[0]
    if high is None:
        return best
    watermark = high - dt.timedelta(milliseconds=LATENESS_MS)
    on_time = best.where(F.col("timestamp") >= F.lit(watermark))
    recent = state.where(F.col("event_date") >= F.lit(watermark.date())).where(F.col("timestamp") >= F.lit(watermark))
    return on_time.join(recent.select(*pay.PAYMENT_KEY), pay.PAYMENT_KEY, "left_anti")


def run_clean_payments(
    spark: SparkSession, root: str, snapshot: str = "2022-10-01", max_files_per_trigger: int | None = None, reader: str = "clean_payments"
) -> str:
    """Process every available payment file once; return the cleaned sink folder.

    Sink, state and checkpoint belong to one `reader`, so several streams may
    clean the same source side by side.

    Each micro-batch writes its rows, quarantined rows and emitted keys under
    its own batch id, so a re-executed batch replaces exactly its own output
    and the stream checkpoint makes a restart skip committed batches.
    """
    base = f"{source_dir(spark, root)}/{reader}"
    sink = f"{base}/{SILVER_STREAM_DIR}"
    quarantine_sink = f"{base}/{QUARANTINE_STREAM_DIR}"
    state_path = f"{base}/{STATE_DIR}"
    watch_banks = tables.read(spark, root, "watch_banks")
    watch_accounts = tables.read(spark, root, "watch_accounts")

    def process(batch: DataFrame, batch_id: int) -> None:
        rows, quarantine = pay.flag_and_validate(batch, watch_banks, watch_accounts)
        rows = rows.select(*STREAM_COLUMNS)
        quarantine.write.mode("overwrite").parquet(f"{quarantine_sink}/batch_id={batch_id}")
        fresh = cut_lineage(dedupe_against_state(spark, rows, state_path, batch_id))
        fresh.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
        keys = fresh.select(*pay.PAYMENT_KEY, F.to_date("timestamp").alias("event_date"))
        keys.write.mode("overwrite").partitionBy("event_date").parquet(f"{state_path}/batch_id={batch_id}")

    query = (
        read_payment_stream(spark, root, snapshot, max_files_per_trigger)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_location(spark, f"{reader}_cleaning", root))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return sink


def stream_clean_payments(spark: SparkSession, root: str) -> DataFrame:
    sink = run_clean_payments(spark, root)
    return spark.read.parquet(sink).select(*STREAM_COLUMNS)


def _cleaned_rows_stream(spark: SparkSession, sink: str) -> DataFrame:
    schema = StructType(STREAM_SCHEMA.fields + [StructField("batch_id", LongType())])
    return spark.readStream.schema(schema).parquet(sink).select(*STREAM_COLUMNS)


def _committed(spark: SparkSession, log_table: str, batch_id: int) -> bool:
    if not table_exists(spark, log_table):
        return False
    return spark.table(log_table).where(F.col("batch_id") == batch_id).limit(1).count() > 0


def _commit(spark: SparkSession, log_table: str, batch_id: int) -> None:
    append_table(spark.createDataFrame([(batch_id,)], "batch_id long"), log_table)


def stream_daily_summary(spark: SparkSession, root: str, cleaned: str | None = None) -> DataFrame:
    """Daily summary kept current from the cleaned stream.

    Each micro-batch names the days it touches; those days are recomputed
    exactly from the stored cleaned rows (distinct senders included) and
    replace their previous rows.  A day stops changing once the watermark has
    passed its end, because later rows for it are dropped as late upstream.
    """
    sink = cleaned or run_clean_payments(spark, root, reader="daily_summary")
    summary_table, log_table = source_table(SUMMARY_TABLE, root), source_table("streams.daily_summary_commits", root)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if _committed(spark, log_table, batch_id):
            return
        days = batch.select(F.to_date("timestamp").alias("transaction_date")).distinct()
        stored = spark.read.parquet(sink).select(*STREAM_COLUMNS)
        touched = stored.join(F.broadcast(days), F.to_date(stored.timestamp) == days.transaction_date, "left_semi")
        fresh = marts.daily_transaction_summary(touched)
        if table_exists(spark, summary_table):
            kept = spark.table(summary_table).join(F.broadcast(days), "transaction_date", "left_anti")
            fresh = kept.unionByName(fresh)
        replace_table(cut_lineage(fresh), summary_table)
        _commit(spark, log_table, batch_id)

    q = (
        _cleaned_rows_stream(spark, sink)
        .writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint_location(spark, "daily_summary", root))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.table(summary_table)


def _merge_stats(old: DataFrame, new: DataFrame) -> DataFrame:
    """Combine two per-account flagged statistics tables (sums, maxima, format sets)."""
    o = old.select(*[F.col(c).alias(f"o_{c}") if c != "account_id" else F.col(c) for c in old.columns])
    n = new.select(*[F.col(c).alias(f"n_{c}") if c != "account_id" else F.col(c) for c in new.columns])
    j = o.join(n, "account_id", "full_outer")

    def add(c):
        return (F.coalesce(F.col(f"o_{c}"), F.lit(0)) + F.coalesce(F.col(f"n_{c}"), F.lit(0))).alias(c)

    return j.select(
        "account_id",
        add("indicator_count").cast("long").alias("indicator_count"),
        (F.coalesce(F.col("o_total_exact"), F.lit(0).cast("decimal(28,8)")) + F.coalesce(F.col("n_total_exact"), F.lit(0).cast("decimal(28,8)"))).cast("decimal(38,8)").alias("total_exact"),
        F.greatest("o_max_paid", "n_max_paid").alias("max_paid"),
        add("cross_currency_count").cast("long").alias("cross_currency_count"),
        add("high_value_wire_count").cast("long").alias("high_value_wire_count"),
        F.greatest("o_is_laundering", "n_is_laundering").cast("int").alias("is_laundering"),
        F.array_sort(
            F.array_union(F.coalesce("o_txn_formats", F.array().cast("array<string>")), F.coalesce("n_txn_formats", F.array().cast("array<string>")))
        ).alias("txn_formats"),
    )


def stream_investigation_queue(spark: SparkSession, root: str, cleaned: str | None = None) -> DataFrame:
    """Investigation queue kept current as cleaned payments arrive.

    Per-account flagged statistics are additive, so each micro-batch's
    statistics are merged into the stored ones; only accounts the batch touched
    are rescored and replaced in the stored queue.
    """
    from moneytrail.plans.silver import silver_account_rows

    sink = cleaned or run_clean_payments(spark, root, reader="investigation_queue")
    accounts = cut_lineage(silver_account_rows(spark, root))
    queue_table, stats_table = source_table(QUEUE_TABLE, root), source_table(QUEUE_STATS_TABLE, root)
    log_table = source_table("streams.queue_commits", root)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if _committed(spark, log_table, batch_id):
            return
        fresh = marts.flagged_account_stats(batch)
        fresh = fresh.select(*[F.col(c).cast("decimal(38,8)").alias(c) if c == "total_exact" else F.col(c) for c in fresh.columns])
        touched = fresh.select("account_id")
        if table_exists(spark, stats_table):
            stored = spark.table(stats_table)
            changed = _merge_stats(stored.join(touched, "account_id", "left_semi"), fresh)
            merged = stored.join(touched, "account_id", "left_anti").unionByName(changed)
        else:
            changed = fresh
            merged = fresh
        merged = cut_lineage(merged)
        replace_table(merged, stats_table)
        rescored = marts.score_queue(merged.join(touched, "account_id", "left_semi"), accounts)
        if table_exists(spark, queue_table):
            kept = spark.table(queue_table).join(touched, "account_id", "left_anti")
            rescored = kept.unionByName(rescored)
        replace_table(cut_lineage(rescored), queue_table)
        _commit(spark, log_table, batch_id)

    q = (
        _cleaned_rows_stream(spark, sink)
        .writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint_location(spark, "investigation_queue", root))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.table(queue_table)


def frozen_payment_model(spark: SparkSession, txns: DataFrame, accounts: DataFrame, seed: int = 42):
    """Fit the payment forest on stored silver rows and freeze its population statistics."""
    corridors = store_rows(marts.cross_bank_flow(txns, accounts))
    queue = store_rows(marts.investigation_queue(txns, accounts, ordered=False))
    enriched = feat.enrich_for_scoring(marts.aml_risk_indicators(txns), corridors, queue)
    features = store_rows(feat.payment_features(enriched))
    moments = features.agg(
        *[F.avg(c).alias(f"mean_{c}") for c in feat.PAYMENT_FEATURES],
        *[F.stddev_pop(c).alias(f"sd_{c}") for c in feat.PAYMENT_FEATURES],
        F.avg("amount").alias("mean_amount"),
    ).first().asDict()
    table = _standardize_frozen(features, moments)
    z_cols = [f"{c}_z" for c in feat.PAYMENT_FEATURES]
    forest = iforest.fit_isolation_forest(table, z_cols, feat.PAYMENT_KEY, seed=seed)
    scored = store_rows(iforest.score_isolation_forest(table, forest).select("raw_score"))
    lo_hi = scored.agg(F.min("raw_score").alias("lo"), F.max("raw_score").alias("hi")).first()
    (cut,) = exact_quantiles(scored, "raw_score", [1 - 0.013])
    frozen = dict(moments, lo=lo_hi["lo"], hi=lo_hi["hi"], cut=cut)
    return forest, frozen, corridors, queue


def _standardize_frozen(df: DataFrame, moments: dict) -> DataFrame:
    z = {}
    for c in feat.PAYMENT_FEATURES:
        mean, sd = moments[f"mean_{c}"], moments[f"sd_{c}"]
        if sd is None or sd == 0 or mean is None:
            z[f"{c}_z"] = F.lit(0.0)
        else:
            z[f"{c}_z"] = F.coalesce((F.col(c) - F.lit(mean)) / F.lit(sd), F.lit(0.0))
    return df.withColumns(z)


def score_frozen(rows: DataFrame, forest, frozen: dict, corridors: DataFrame, queue: DataFrame) -> DataFrame:
    """Score cleaned payment rows (batch or stream) with the frozen model."""
    indicators = rows.select(*marts.indicator_columns())
    enriched = feat.enrich_for_scoring(indicators, corridors, queue)
    table = _standardize_frozen(feat.payment_features(enriched), frozen)
    scored = iforest.score_isolation_forest(table, forest)
    lo, hi = frozen["lo"], frozen["hi"]
    anomaly = F.lit(0.0) if hi is None or lo is None or hi <= lo else F.least(F.greatest((F.col("raw_score") - F.lit(lo)) / F.lit(hi - lo) * 100, F.lit(0.0)), F.lit(100.0))
    out = scored.withColumns(
        {
            "anomaly_score": anomaly,
            "ml_flag": F.coalesce((F.col("raw_score") > F.lit(frozen["cut"])).cast("int"), F.lit(0)),
            "rule1_flag": ((F.col("is_wire") == 1) & (F.col("amount") > 100_000)).cast("int"),
            "rule2_flag": ((F.col("is_cross_currency") == 1) & (F.col("amount") > F.lit(frozen["mean_amount"] or 0.0))).cast("int"),
            "rule3_flag": (F.col("bank_pair_launder_rate") > 0.5).cast("int"),
        }
    )
    out = out.withColumn("rule_flag", ((F.col("rule1_flag") + F.col("rule2_flag") + F.col("rule3_flag")) > 0).cast("int"))
    out = out.withColumn("confidence_tier", scoring.tier_expr())
    return out.select(
        "txn_time", "from_bank", "account_id", "amount", "raw_score", "anomaly_score", "ml_flag",
        "rule1_flag", "rule2_flag", "rule3_flag", "rule_flag", "confidence_tier",
    )


def stored_payment_model(spark: SparkSession, root: str):
    """The frozen payment model of a source folder: fitted once for each load date of its stored silver table."""
    from moneytrail.plans.detection import load_forest, save_forest
    from moneytrail.plans.silver import build_silver_transactions, silver_account_rows, silver_table

    payments = silver_table("payments", root)
    txns = read_table(spark, payments) if table_exists(spark, payments) else build_silver_transactions(spark, root)
    load_date = txns.select(F.max("load_date")).first()[0]
    name = f"payment_stream_{source_key(root)}_{load_date}"
    models = f"{source_dir(spark, root)}/{MODEL_DIR}/load_date={load_date}"
    statistics = newest_complete(spark, f"{models}/*/statistics")
    if statistics is None:
        forest, frozen, corridors, queue = frozen_payment_model(spark, txns, silver_account_rows(spark, root))
        save_forest(spark, forest, name)
        folder = f"{models}/{new_stamp()}"
        corridors.write.parquet(f"{folder}/corridors")
        queue.write.parquet(f"{folder}/queue")
        # Written last: a fit that was cut short is repeated.
        schema = ", ".join(f"{key} double" for key in frozen)
        statistics = f"{folder}/statistics"
        spark.createDataFrame([tuple(frozen.values())], schema).write.parquet(statistics)
    folder = statistics.removesuffix("/statistics")
    frozen = spark.read.parquet(statistics).first().asDict()
    return load_forest(spark, name), frozen, spark.read.parquet(f"{folder}/corridors"), spark.read.parquet(f"{folder}/queue")


def stream_score_payments(spark: SparkSession, root: str, cleaned: str | None = None) -> DataFrame:
    """Tiered alerts for streaming payments, scored by the stored forest.

    Each micro-batch writes its alerts under its own batch id, so a repeated
    batch replaces its own output.
    """
    model = stored_payment_model(spark, root)
    sink = cleaned or run_clean_payments(spark, root, reader="score_payments")
    out = f"{source_dir(spark, root)}/{ALERTS_DIR}"

    def score(batch: DataFrame, batch_id: int) -> None:
        scoring.alerts_only(score_frozen(batch, *model)).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    q = (
        _cleaned_rows_stream(spark, sink)
        .writeStream.foreachBatch(score)
        .option("checkpointLocation", checkpoint_location(spark, "score_payments", root))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(out).drop("batch_id")
