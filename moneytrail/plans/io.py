"""Operational jobs: refresh from the ledger, publish, widen tables, build marts, the daily flow."""

from __future__ import annotations

import datetime as dt
import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DoubleType, LongType, StringType, StructField, StructType

from moneytrail import tables
from moneytrail.operators import quality as dq
from moneytrail.plans import gold
from moneytrail.plans import reports
from moneytrail.plans import silver
from moneytrail.sources.catalog import (
    append_table,
    catalog_lock,
    cut_lineage,
    export_snapshot,
    newest_export,
    read_table,
    replace_table,
    source_dir,
    source_table,
    table_exists,
)

log = logging.getLogger("moneytrail")

LEDGER_TABLE = "ops.processed_loads"
SILVER_BUILDERS = {
    "payments": silver.build_silver_transactions,
    "bank_accounts": silver.build_silver_accounts,
    "price_bars": silver.build_silver_prices,
}
GOLD_NAMESPACE = "gold"


def ledger(spark: SparkSession, root: str) -> DataFrame:
    """The processed-loads ledger; seeded once from the landed ledger table."""
    name = source_table(LEDGER_TABLE, root)
    if not table_exists(spark, name):
        seed = tables.read(spark, root, "processed_loads").select(
            "source", "load_date", F.col("processed_at").cast("timestamp_ntz").alias("processed_at")
        )
        replace_table(seed, name)
    return spark.table(name)


def record_load(spark: SparkSession, root: str, source: str, load_date) -> None:
    row = spark.createDataFrame([(source, load_date)], "source string, load_date date").withColumn(
        "processed_at", F.localtimestamp()
    )
    append_table(row, source_table(LEDGER_TABLE, root))


def refresh_silver_if_new(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild silver only for sources whose newest snapshot is not in the ledger.

    The ledger row is appended only after the silver table is written, so a run
    stopped in between is simply repeated on restart.
    """
    out = []
    for source, build in SILVER_BUILDERS.items():
        newest = tables.read(spark, root, source).select(F.max("load_date")).first()[0]
        done = ledger(spark, root).where((F.col("source") == source) & (F.col("load_date") == F.lit(newest))).limit(1).count() > 0
        target = silver.silver_table(source, root)
        if not done:
            build(spark, root)
            record_load(spark, root, source, newest)
        rows = read_table(spark, target).count() if table_exists(spark, target) else None
        out.append((source, newest, not done, rows))
    schema = StructType(
        [
            StructField("source", StringType()),
            StructField("newest_load_date", DateType()),
            StructField("refreshed", BooleanType()),
            StructField("silver_rows", LongType()),
        ]
    )
    return spark.createDataFrame(out, schema)


def publish_snapshot(spark: SparkSession, root: str, table_name: str) -> DataFrame:
    """Replace a catalog table with the newest dated Parquet export under root."""
    path, newest = newest_export(spark, root)
    count = replace_table(spark.read.parquet(path), table_name).count()
    return spark.createDataFrame([(table_name, dt.date.fromisoformat(newest), count)], "table_name string, snapshot_date date, row_count bigint")


def add_column(spark: SparkSession, table_name: str, column: str, data_type: str) -> None:
    """Add a nullable column unless the table already has it; old rows read NULL."""
    with catalog_lock:
        if column not in spark.table(table_name).columns:
            spark.sql(f"ALTER TABLE {table_name} ADD COLUMNS ({column} {data_type})")


def merge_column(spark: SparkSession, table_name: str, updates: DataFrame, key: list[str], column: str) -> DataFrame:
    """Set `column` on rows whose key matches an update (NULL never matches); insert none.

    The merged rows are checkpointed before the table is replaced, so the
    replacement never reads the table it overwrites.  Rerunning with the same
    updates gives the same table.
    """
    current = read_table(spark, table_name)
    if column not in current.columns:
        current = current.withColumn(column, F.lit(None).cast(updates.schema[column].dataType))
    fresh = updates.select(*key, F.col(column).alias("_new")).dropDuplicates(key)
    merged = current.join(fresh, key, "left").withColumn(column, F.coalesce(F.col("_new"), F.col(column))).drop("_new")
    merged = cut_lineage(merged.select(*current.columns))
    return replace_table(merged, table_name)


def gold_table(mart: str, root: str) -> str:
    """Name of the stored mart of one source folder."""
    return source_table(f"{GOLD_NAMESPACE}.{mart}", root)


def build_gold_marts(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild every gold mart in full from the stored silver tables."""
    for source, build in SILVER_BUILDERS.items():
        if not table_exists(spark, silver.silver_table(source, root)):
            build(spark, root)
    txns = read_table(spark, silver.silver_table("payments", root))
    accounts = read_table(spark, silver.silver_table("bank_accounts", root))
    prices = read_table(spark, silver.silver_table("price_bars", root))
    counts = []
    for name, mart in gold.gold_marts(txns, accounts, prices).items():
        stored = replace_table(mart, gold_table(name, root))
        counts.append((name, stored.count()))
    return spark.createDataFrame(counts, "mart_name string, row_count bigint")


def daily_refresh_flow(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled run over landed tables: one row per step with its outcome.

    Steps: refresh silver from the ledger (the payment gate raises before any
    write), clean the transfers, export and publish the payment snapshot, run
    the quality suites (reported, never raised), rebuild the marts and run the
    mart tests (logged, never raised).
    """
    steps = []

    def step(name: str, action):
        started = time.time()
        try:
            rows = action()
            steps.append((name, "ok", rows, time.time() - started))
        except dq.QualityGateError:
            steps.append((name, "failed", None, time.time() - started))
            raise
        except Exception as exc:
            log.warning("step %s failed: %s", name, exc)
            steps.append((name, "failed", None, time.time() - started))

    refreshed = {}

    def refresh():
        result = refresh_silver_if_new(spark, root).collect()
        refreshed.update({r["source"]: r["refreshed"] for r in result})
        return sum(1 for r in result if r["refreshed"])

    step("refresh_silver", refresh)
    step("silver_balance", lambda: silver.build_silver_balance(spark, root).count())

    def publish():
        stored = read_table(spark, silver.silver_table("payments", root))
        load_date = stored.select(F.max("load_date")).first()[0]
        export_root = f"{source_dir(spark, root)}/published/silver_transactions"
        export_snapshot(stored, export_root, load_date)
        return publish_snapshot(spark, export_root, "published.silver_transactions").first()["row_count"]

    step("publish_silver", publish)
    step("quality_balance", lambda: reports.quality_scan_balance(spark, root).where(~F.col("passed")).count())
    step("quality_prices", lambda: reports.quality_scan_prices(spark, root).where(~F.col("passed")).count())
    step("build_gold_marts", lambda: build_gold_marts(spark, root).count())

    def mart_tests():
        marts = {name: read_table(spark, gold_table(name, root)) for name in gold.GOLD_MART_NAMES}
        return dq.run_mart_tests(marts).where(~F.col("passed")).count()

    step("mart_tests", mart_tests)
    schema = StructType(
        [
            StructField("step", StringType()),
            StructField("status", StringType()),
            StructField("rows", LongType()),
            StructField("seconds", DoubleType()),
        ]
    )
    return spark.createDataFrame(steps, schema)
