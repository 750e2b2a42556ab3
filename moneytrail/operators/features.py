"""Detector inputs: enrichment, feature derivation and standardisation."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneytrail.functions.exprs import as_flag

PAYMENT_FEATURES = [
    "amount",
    "log_amount",
    "is_cross_currency",
    "is_high_value_wire",
    "is_wire",
    "is_ach",
    "amount_x_cross_ccy",
    "amount_x_wire",
]
BALANCE_FEATURES = ["amount", "balance_gap", "gap_ratio", "dest_drain", "is_transfer"]
PAYMENT_KEY = ["txn_time", "from_bank", "account_id", "amount"]

ENRICHED_COLUMNS = [
    "account_id",
    "from_bank",
    "to_bank",
    "payment_format",
    "amount",
    "receiving_currency",
    "payment_currency",
    "is_cross_currency",
    "is_high_value_wire",
    "is_fraud",
    "txn_time",
    "bank_pair_launder_rate",
    "bank_pair_launder_count",
    "priority_score",
    "indicator_count",
    "cross_currency_count",
    "high_value_wire_count",
    "entity_name",
    "bank_name",
]


def enrich_for_scoring(indicators: DataFrame, corridors: DataFrame, queue: DataFrame) -> DataFrame:
    """Attach corridor laundering rates and queue context to every detector row.

    Corridors and the queue are far smaller than the payments; each is joined
    by broadcast when its counted size is within bounds and by a shuffle join
    (with adaptive skew splitting for the hot sender) otherwise.
    """
    pair = corridors.select(
        "from_bank",
        "to_bank",
        F.col("laundering_rate_pct").alias("_rate"),
        F.col("laundering_count").alias("_count"),
    )
    q = queue.select(
        "account_id",
        F.col("priority_score").alias("_priority"),
        F.col("indicator_count").alias("_indicators"),
        F.col("cross_currency_count").alias("_xccy"),
        F.col("high_value_wire_count").alias("_hvw"),
        F.col("entity_name").alias("_entity"),
        F.col("bank_name").alias("_bank"),
    )
    joined = indicators.join(pair, ["from_bank", "to_bank"], "left")
    joined = joined.join(q, ["account_id"], "left")
    return joined.select(
        "account_id",
        "from_bank",
        "to_bank",
        "payment_format",
        F.coalesce(F.col("amount"), F.lit(0.0)).alias("amount"),
        "receiving_currency",
        "payment_currency",
        as_flag("is_cross_currency").alias("is_cross_currency"),
        as_flag("is_high_value_wire").alias("is_high_value_wire"),
        as_flag("is_fraud").alias("is_fraud"),
        "txn_time",
        F.coalesce(F.col("_rate"), F.lit(0.0)).alias("bank_pair_launder_rate"),
        F.coalesce(F.col("_count"), F.lit(0)).cast("long").alias("bank_pair_launder_count"),
        F.coalesce(F.col("_priority"), F.lit(0)).cast("int").alias("priority_score"),
        F.coalesce(F.col("_indicators"), F.lit(0)).cast("long").alias("indicator_count"),
        F.col("_xccy").cast("long").alias("cross_currency_count"),
        F.col("_hvw").cast("long").alias("high_value_wire_count"),
        F.coalesce(F.col("_entity"), F.lit("Unknown")).alias("entity_name"),
        F.coalesce(F.col("_bank"), F.lit("Unknown")).alias("bank_name"),
    )


def payment_features(enriched: DataFrame, payment_format: str | None = None) -> DataFrame:
    """The eight payment features; `is_wire`/`is_ach` ignore case and spaces."""
    df = enriched if payment_format is None else enriched.where(F.col("payment_format") == F.lit(payment_format))
    fmt = F.lower(F.trim(F.col("payment_format")))
    df = df.withColumns(
        {
            "is_wire": F.coalesce((fmt == "wire").cast("int"), F.lit(0)),
            "is_ach": F.coalesce((fmt == "ach").cast("int"), F.lit(0)),
            "log_amount": F.log1p("amount"),
        }
    )
    return df.withColumns(
        {
            "amount_x_cross_ccy": F.col("amount") * F.col("is_cross_currency"),
            "amount_x_wire": F.col("amount") * F.col("is_wire"),
        }
    )


def balance_features(discrepancies: DataFrame, txn_type: str | None = None) -> DataFrame:
    df = discrepancies if txn_type is None else discrepancies.where(F.col("type") == F.lit(txn_type))
    return df.withColumns(
        {
            "gap_ratio": F.col("balance_gap") / F.greatest(F.col("amount"), F.lit(1.0)),
            "dest_drain": F.col("newbalanceDest") - F.col("oldbalanceDest"),
            "is_transfer": (F.col("type") == "TRANSFER").cast("int"),
        }
    )


def standardize(df: DataFrame, cols: Sequence[str], suffix: str = "_z") -> DataFrame:
    """(x - mean) / population deviation per column; 0 for a constant column.

    The means and deviations are aggregated once and enter the plan as numbers,
    so steps that read the rows again do not repeat the aggregation.
    A missing value becomes 0, the mean, so the forest sees complete rows.
    """
    stats = df.agg(*[F.avg(c).alias(f"mean_{c}") for c in cols], *[F.stddev_pop(c).alias(f"sd_{c}") for c in cols]).first()
    z = {}
    for c in cols:
        mean, sd = stats[f"mean_{c}"], stats[f"sd_{c}"]
        z[f"{c}{suffix}"] = F.coalesce((F.col(c) - F.lit(mean)) / F.lit(sd), F.lit(0.0)) if sd else F.lit(0.0)
    return df.withColumns(z)
