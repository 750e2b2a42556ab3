"""Cleaning of inter-bank payments into the silver payments table.

Steps, in order: keep positive amounts, parse the payment minute, flag
cross-currency and high-value wires, relabel large cross-bank wires that meet
enough watch-list and amount signals (even from a missing label), send rows
with an unusable time or label to quarantine, set the risk flag, collapse
duplicates on the payment key and stamp lineage.  Each step is a plain DataFrame function so that callers can
reuse one of them (the streaming cleaner does).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moneytrail.functions.exprs import exact_pct, parse_payment_minute

# Payment key: one silver row per key.  The receiver is deliberately not part of it.
PAYMENT_KEY = ["timestamp", "from_bank", "account", "amount_paid"]

# Columns that pick the surviving copy of a key, after the highest label.
SURVIVOR_ORDER = [
    "account_1",
    "to_bank",
    "payment_format",
    "receiving_currency",
    "payment_currency",
    "amount_received",
]

RAW_PAYMENT_COLUMNS = [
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
]

SILVER_PAYMENT_COLUMNS = RAW_PAYMENT_COLUMNS + [
    "ingestion_timestamp",
    "data_source",
    "pipeline_version",
    "load_date",
    "is_cross_currency",
    "is_high_value_wire",
    "risk_flag",
]

WIRE = "Wire"
ACH = "ACH"


def normalize_columns(df: DataFrame, replace_dots: bool = True) -> DataFrame:
    """Lower-case column names; spaces (and dots, for payments) become `_`."""
    names = []
    for name in df.columns:
        n = name.strip().lower().replace(" ", "_")
        if replace_dots:
            n = n.replace(".", "_")
        names.append(n)
    return df.toDF(*names)


def drop_nonpositive(df: DataFrame, column: str = "amount_paid") -> DataFrame:
    """Keep rows whose amount is above 0; NULL amounts are dropped too."""
    return df.where(F.col(column) > 0)


def parse_transactions(df: DataFrame) -> DataFrame:
    """Parse the payment minute (NULL when malformed) and type the label."""
    return df.withColumns(
        {
            "timestamp": parse_payment_minute("timestamp"),
            "is_laundering": F.col("is_laundering").try_cast("int"),
        }
    )


def validity(df: DataFrame) -> Column:
    """A parsed row is usable when it has a time and a 0/1 label."""
    return F.coalesce(F.col("timestamp").isNotNull() & F.col("is_laundering").isin(0, 1), F.lit(False))


def quarantine_reason() -> Column:
    return F.when(F.col("timestamp").isNull(), F.lit("unparseable_timestamp")).otherwise(F.lit("invalid_label"))


def flag_cross_currency(df: DataFrame) -> DataFrame:
    """Receiving and payment currency differ; NULL if either is missing."""
    return df.withColumn("is_cross_currency", F.col("receiving_currency") != F.col("payment_currency"))


def flag_high_value_wire(df: DataFrame, threshold: float = 100_000, wire_label: str = WIRE) -> DataFrame:
    """Exact-text Wire payments strictly above the threshold."""
    return df.withColumn(
        "is_high_value_wire",
        (F.col("payment_format") == F.lit(wire_label)) & (F.col("amount_paid") > F.lit(threshold)),
    )


def watch_signals(df: DataFrame, watch_banks: DataFrame, watch_accounts: DataFrame) -> DataFrame:
    """Add `signal_count`, the number of the four relabelling signals that hold.

    a: sending bank on a bank watch list; b: amount is a round thousand (remainder
    below 1); c: cross-bank and above one million; d: sender account on an account
    watch list (exact text).  Watch lists are reduced to distinct ids first, so a
    name listed twice counts once and the join never multiplies payment rows.
    Spark broadcasts the lists when their scanned size is small and shuffles
    them otherwise.
    """
    banks = watch_banks.select(F.col("bank_id").alias("_watch_bank")).distinct()
    accounts = watch_accounts.select(F.col("account").alias("_watch_account")).distinct()
    joined = df.join(banks, F.col("from_bank") == F.col("_watch_bank"), "left").join(
        accounts, F.col("account") == F.col("_watch_account"), "left"
    )
    a = F.col("_watch_bank").isNotNull().cast("int")
    b = ((F.col("amount_paid") % 1000) < 1).cast("int")
    c = ((F.col("amount_paid") > 1_000_000) & (F.col("from_bank") != F.col("to_bank"))).cast("int")
    d = F.col("_watch_account").isNotNull().cast("int")
    return joined.withColumn("signal_count", a + b + c + d).drop("_watch_bank", "_watch_account")


def augment_wire_labels(
    df: DataFrame,
    watch_banks: DataFrame,
    watch_accounts: DataFrame,
    min_amount: float = 200_000,
    min_signals: int = 2,
    wire_label: str = WIRE,
    keep_signals: bool = False,
) -> DataFrame:
    """Set `is_laundering = 1` on large cross-bank wires with enough signals.

    A label is only ever added, never cleared; a NULL label stays NULL unless
    the row qualifies.
    """
    with_signals = watch_signals(df, watch_banks, watch_accounts)
    qualifies = (
        (F.col("payment_format") == F.lit(wire_label))
        & (F.col("from_bank") != F.col("to_bank"))
        & (F.col("amount_paid") > F.lit(min_amount))
        & (F.col("signal_count") >= F.lit(min_signals))
    )
    out = with_signals.withColumn(
        "is_laundering", F.when(F.coalesce(qualifies, F.lit(False)), F.lit(1)).otherwise(F.col("is_laundering"))
    )
    return out if keep_signals else out.drop("signal_count")


def flag_risk(df: DataFrame, threshold: float = 50_000) -> DataFrame:
    """Risk flag: cross-currency, a high-value wire, or a large Wire/ACH; never NULL."""
    large_transfer = F.col("payment_format").isin(WIRE, ACH) & (F.col("amount_paid") > F.lit(threshold))
    expr = F.col("is_cross_currency") | F.col("is_high_value_wire") | large_transfer
    return df.withColumn("risk_flag", F.coalesce(expr, F.lit(False)))


def survivor_order(label_col: str = "is_laundering") -> list[Column]:
    return [F.col(label_col).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in SURVIVOR_ORDER]


def dedupe_payments(df: DataFrame, key: list[str] = PAYMENT_KEY, copies_col: str | None = None) -> DataFrame:
    """One row per payment key: the labelled copy, then the smallest other fields.

    NULL key parts compare equal.  The window shuffles once on the key, which is
    high-cardinality (it includes the minute and the amount), so a busy sender
    account does not concentrate rows in one task.  The survivor is the row with
    none before it: few keys repeat, so looking for the first row of each key
    in every input partition, as Spark does for ranks, would only sort twice.
    With `copies_col` set, the number of input rows merged into each survivor is
    returned as well.
    """
    w = Window.partitionBy(*key).orderBy(*survivor_order())
    out = df.withColumn("_before", F.lag(F.lit(1)).over(w))
    if copies_col:
        out = out.withColumn(copies_col, F.count(F.lit(1)).over(Window.partitionBy(*key)))
    return out.where(F.col("_before").isNull()).drop("_before")


def stamp_lineage(df: DataFrame, version: str = "v2.0") -> DataFrame:
    """Overwrite `pipeline_version` and add the processing time."""
    return df.withColumns({"pipeline_version": F.lit(version), "silver_processed_at": F.current_timestamp()})


def flag_and_validate(
    raw: DataFrame, watch_banks: DataFrame, watch_accounts: DataFrame, high_value: float = 100_000, risk_threshold: float = 50_000
) -> tuple[DataFrame, DataFrame]:
    """Raw payments to (flagged and relabelled valid rows, quarantined rows), before deduplication.

    Labels are added first, so a wire without a label is kept when the signals label it.
    """
    parsed = parse_transactions(drop_nonpositive(raw))
    flagged = flag_high_value_wire(flag_cross_currency(parsed), high_value)
    relabelled = augment_wire_labels(flagged, watch_banks, watch_accounts)
    quarantine = relabelled.where(~validity(relabelled)).select(*parsed.columns, quarantine_reason().alias("reject_reason"))
    return flag_risk(relabelled.where(validity(relabelled)), risk_threshold), quarantine


def clean_transactions(
    raw: DataFrame,
    watch_banks: DataFrame,
    watch_accounts: DataFrame,
    high_value: float = 100_000,
    risk_threshold: float = 50_000,
    version: str = "v2.0",
) -> tuple[DataFrame, DataFrame]:
    """Raw payments of one snapshot to (silver rows, quarantined rows)."""
    risky, quarantine = flag_and_validate(normalize_columns(raw), watch_banks, watch_accounts, high_value, risk_threshold)
    deduped = dedupe_payments(risky)
    silver = stamp_lineage(deduped.select(*SILVER_PAYMENT_COLUMNS), version)
    return silver, quarantine


def label_audit(txns: DataFrame, wire_label: str = WIRE) -> DataFrame:
    """One-row audit of labels, wire labels and the two flags, in a single pass."""
    is_wire = F.col("payment_format") == F.lit(wire_label)
    agg = txns.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.coalesce(F.sum(F.col("is_laundering").cast("long")), F.lit(0)).alias("laundering_count"),
        F.count_if(is_wire).alias("wire_rows"),
        F.coalesce(F.sum(F.when(is_wire, F.col("is_laundering")).cast("long")), F.lit(0)).alias("wire_laundering_count"),
        F.count_if(F.coalesce(F.col("is_cross_currency"), F.lit(False))).alias("cross_currency_count"),
        F.count_if(F.coalesce(F.col("is_high_value_wire"), F.lit(False))).alias("high_value_wire_count"),
    )
    return agg.select(
        F.col("total_rows").cast("long"),
        F.col("laundering_count").cast("long"),
        exact_pct("laundering_count", "total_rows").alias("laundering_rate_pct"),
        F.col("wire_rows").cast("long"),
        F.col("wire_laundering_count").cast("long"),
        exact_pct("wire_laundering_count", "wire_rows").alias("wire_laundering_rate_pct"),
        F.col("cross_currency_count").cast("long"),
        F.col("high_value_wire_count").cast("long"),
    )
