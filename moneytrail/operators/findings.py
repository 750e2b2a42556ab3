"""Alerts kept as dated findings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneytrail.sources.catalog import read_partitions, replace_partition


def risk_findings(alerts: DataFrame, market_days: DataFrame) -> DataFrame:
    """Payment alerts with the market stress of their day; days without prices have none (NULL)."""
    days = market_days.select(F.col("transaction_date").alias("_day"), F.col("is_market_stress_day").cast("boolean").alias("market_stress_day"))
    return alerts.join(days, F.to_date("txn_time") == F.col("_day"), "left").select(
        "account_id", "txn_time", "from_bank", F.col("payment_format").alias("transaction_type"), "amount", "anomaly_score",
        F.col("confidence_tier").alias("risk_level"), "is_fraud", "market_stress_day",
    )


def record_findings(findings: DataFrame, folder: str, run_date: dt.date) -> DataFrame:
    """Store one run's findings and return them as stored.

    A rerun replaces the findings of its date; those of other dates stay as they are.
    """
    replace_partition(findings, folder, "run_date", run_date)
    stored = read_partitions(findings.sparkSession, folder, "run_date", run_date)
    return stored.select(F.col("run_date").cast("date").alias("run_date"), *findings.columns)
