"""Cleaning of the account master into the silver accounts table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moneytrail.operators.payments import stamp_lineage

SILVER_ACCOUNT_COLUMNS = [
    "account_number",
    "bank_name",
    "bank_id",
    "entity_id",
    "entity_name",
    "entity_type_encoded",
    "ingestion_timestamp",
    "data_source",
    "pipeline_version",
    "load_date",
]

# Entity kinds tested in this order against the trimmed name; the first
# case-sensitive substring that occurs wins.
ENTITY_TYPES = [("Corporation", 0), ("Partnership", 1), ("Sole Proprietorship", 2)]
ENTITY_TYPE_NAMES = {0: "Corporation", 1: "Partnership", 2: "Sole Proprietorship"}


def trim_account_names(df: DataFrame) -> DataFrame:
    """Strip leading and trailing spaces from names (and entity_type if present)."""
    cols = {c: F.trim(F.col(c)) for c in ("entity_name", "bank_name", "entity_type") if c in df.columns}
    return df.withColumns(cols)


def encode_entity_type(df: DataFrame, name_col: str = "entity_name") -> DataFrame:
    """0 Corporation, 1 Partnership, 2 Sole Proprietorship, else (and NULL) -1."""
    expr = F.lit(-1)
    for word, code in reversed(ENTITY_TYPES):
        expr = F.when(F.col(name_col).contains(word), F.lit(code)).otherwise(expr)
    return df.withColumn("entity_type_encoded", F.coalesce(expr, F.lit(-1)).cast("int"))


def decode_entity_type(c) -> "F.Column":
    expr = F.lit("Unknown")
    for code, name in ENTITY_TYPE_NAMES.items():
        expr = F.when(c == F.lit(code), F.lit(name)).otherwise(expr)
    return expr


def dedupe_accounts(df: DataFrame) -> DataFrame:
    """One row per account number, whatever the bank: smallest bank id first."""
    w = Window.partitionBy("account_number").orderBy(
        F.col("bank_id").asc_nulls_last(),
        F.col("bank_name").asc_nulls_first(),
        F.col("entity_id").asc_nulls_first(),
        F.col("entity_name").asc_nulls_first(),
    )
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def clean_accounts(raw: DataFrame, version: str = "v2.0") -> DataFrame:
    from moneytrail.operators.payments import normalize_columns

    df = normalize_columns(raw, replace_dots=False)
    df = encode_entity_type(trim_account_names(df))
    df = dedupe_accounts(df)
    return stamp_lineage(df.select(*SILVER_ACCOUNT_COLUMNS), version)


def account_profile(raw_snapshot: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts and banks per entity code, with raw rows and duplicates removed."""
    raw_rows = raw_snapshot.agg(F.count(F.lit(1)).alias("raw_rows"))
    per_code = accounts.groupBy("entity_type_encoded").agg(
        F.count(F.lit(1)).alias("accounts"), F.count_distinct("bank_id").alias("distinct_banks")
    )
    total = accounts.agg(F.count(F.lit(1)).alias("_silver_rows"))
    return (
        per_code.crossJoin(F.broadcast(raw_rows))
        .crossJoin(F.broadcast(total))
        .select(
            F.col("entity_type_encoded").cast("int"),
            F.col("accounts").cast("long"),
            F.col("distinct_banks").cast("long"),
            F.col("raw_rows").cast("long"),
            (F.col("raw_rows") - F.col("_silver_rows")).cast("long").alias("duplicates_removed"),
        )
    )
