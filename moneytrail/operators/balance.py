"""Mobile-money transfers with sender and receiver balances.

Cleaning drops empty amounts, measures how far the sender balance fails to
reconcile with the amount, flags large outflows and removes repeats.  The
discrepant rows feed the balance detector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Transfer types and their codes, in code order.
TRANSFER_TYPES = ["TRANSFER", "CASH_OUT", "PAYMENT", "DEBIT", "CASH_IN"]
OUTFLOW_TYPES = ["TRANSFER", "CASH_OUT"]

BALANCE_KEY = ["step", "type", "amount", "nameOrig", "nameDest"]
BALANCE_TIEBREAK = ["oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest", "isFlaggedFraud"]

SILVER_BALANCE_COLUMNS = [
    "step",
    "type",
    "amount",
    "nameOrig",
    "oldbalanceOrg",
    "newbalanceOrig",
    "nameDest",
    "oldbalanceDest",
    "newbalanceDest",
    "isFraud",
    "isFlaggedFraud",
    "balance_gap",
    "is_balance_discrepancy",
    "hour_of_simulation",
    "day_of_simulation",
    "type_encoded",
    "risk_flag",
    "balance_diff",
    "silver_processed_at",
]

DISCREPANCY_COLUMNS = [
    "account_id",
    "type",
    "amount",
    "oldbalanceOrg",
    "newbalanceOrig",
    "oldbalanceDest",
    "newbalanceDest",
    "is_fraud",
    "balance_gap",
]


def encode_type(c="type"):
    expr = F.lit(-1)
    for code, name in reversed(list(enumerate(TRANSFER_TYPES))):
        expr = F.when(F.col(c) == F.lit(name), F.lit(code)).otherwise(expr)
    return expr.cast("int")


def clean_balance_transactions(raw: DataFrame, high_amount: float | None = None) -> DataFrame:
    """Cleaned transfers; `high_amount` defaults to the mean amount of kept rows.

    The mean is a one-row aggregate joined back by broadcast, so no value passes
    through the driver and the plan stays lazy.
    """
    kept = raw.where(F.col("amount").isNotNull() & (F.col("amount") != 0))
    gap = F.col("oldbalanceOrg") - F.col("amount") - F.col("newbalanceOrig")
    outflow = F.col("type").isin(*OUTFLOW_TYPES)
    df = kept.withColumns(
        {
            "balance_gap": gap,
            "is_balance_discrepancy": outflow & (F.round(gap, 2) != 0),
            "hour_of_simulation": (F.col("step") % 24).cast("int"),
            "day_of_simulation": F.floor(F.col("step") / 24).cast("int"),
            "type_encoded": encode_type(),
            "balance_diff": F.col("newbalanceOrig") - F.col("oldbalanceOrg"),
        }
    )
    if high_amount is None:
        mean = kept.agg(F.avg("amount").alias("_mean_amount"))
        df = df.crossJoin(F.broadcast(mean))
        threshold = F.col("_mean_amount")
    else:
        threshold = F.lit(high_amount)
    df = df.withColumn("risk_flag", F.coalesce(outflow & (F.col("amount") > threshold), F.lit(False)))
    w = Window.partitionBy(*BALANCE_KEY).orderBy(
        F.col("isFraud").desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in BALANCE_TIEBREAK]
    )
    df = df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1)
    return df.withColumn("silver_processed_at", F.current_timestamp()).select(*SILVER_BALANCE_COLUMNS)


def balance_discrepancy_summary(bal: DataFrame) -> DataFrame:
    return bal.where(F.col("is_balance_discrepancy")).select(
        F.col("nameOrig").alias("account_id"),
        "type",
        "amount",
        "oldbalanceOrg",
        "newbalanceOrig",
        "oldbalanceDest",
        "newbalanceDest",
        F.col("isFraud").alias("is_fraud"),
        (F.col("oldbalanceOrg") - F.col("amount") - F.col("newbalanceOrig")).alias("balance_gap"),
    )


def repeat_discrepancy_accounts(bal: DataFrame, min_count: int = 2) -> DataFrame:
    """Senders with at least `min_count` discrepancies; partial aggregation absorbs hot senders."""
    return (
        bal.where(F.col("is_balance_discrepancy"))
        .groupBy(F.col("nameOrig").alias("account_id"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total_amount_transacted"))
        .where(F.col("n") >= min_count)
        .select(
            "account_id",
            F.col("n").cast("long").alias("total_transactions"),
            F.col("n").cast("long").alias("discrepancy_count"),
            "total_amount_transacted",
        )
    )


def fraud_rate_by_type(bal: DataFrame) -> DataFrame:
    from moneytrail.operators.marts import rate_by

    return rate_by(bal, "type", "isFraud")
