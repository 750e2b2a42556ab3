"""Gold marts over the silver payments, accounts and prices.

Aggregations run with Spark's partial (map-side) aggregation, which also
absorbs the hot sender account and the busiest banks.  Where a mart joins
payments to accounts, payments are aggregated to one row per sender first, so
the join never sees the skewed fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moneytrail.functions.exprs import MONEY, exact_pct, exact_ratio, money_sum, round_money

WIRE = "Wire"


def _label_sum(c: str = "is_laundering"):
    return F.coalesce(F.sum(F.col(c).cast("long")), F.lit(0)).cast("long")


def _true_count(c: str):
    return F.count_if(F.coalesce(F.col(c), F.lit(False))).cast("long")


def daily_totals(txns: DataFrame, wire_label: str = WIRE, with_senders: bool = True) -> DataFrame:
    """Per calendar day: counts, volume, labels and flag counts."""
    aggs = [
        F.count(F.lit(1)).cast("long").alias("total_transactions"),
        money_sum("amount_paid").alias("total_volume_usd"),
        _label_sum().alias("laundering_count"),
    ]
    if with_senders:
        aggs.append(F.count_distinct("account").cast("long").alias("unique_senders"))
    aggs += [
        _true_count("is_cross_currency").alias("cross_currency_count"),
        _true_count("is_high_value_wire").alias("high_value_wire_count"),
        F.count_if(F.col("payment_format") == F.lit(wire_label)).cast("long").alias("wire_transfer_count"),
    ]
    return (
        txns.groupBy(F.to_date("timestamp").alias("transaction_date"))
        .agg(*aggs)
        .withColumn("laundering_rate_pct", exact_pct("laundering_count", "total_transactions"))
    )


def daily_transaction_summary(txns: DataFrame, wire_label: str = WIRE) -> DataFrame:
    return daily_totals(txns, wire_label).select(
        "transaction_date",
        "total_transactions",
        "total_volume_usd",
        "laundering_count",
        "laundering_rate_pct",
        "unique_senders",
        "cross_currency_count",
        "high_value_wire_count",
        "wire_transfer_count",
    )


def approx_daily_unique_senders(txns: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Distinct senders per day by HyperLogLog++, without a shuffle on accounts."""
    return txns.groupBy(F.to_date("timestamp").alias("transaction_date")).agg(
        F.count(F.lit(1)).cast("long").alias("total_transactions"),
        F.approx_count_distinct("account", rsd).cast("double").alias("approx_unique_senders"),
    )


def rate_by(df: DataFrame, by: str = "payment_format", label: str = "is_laundering") -> DataFrame:
    """Rows, positives and positive rate per value of `by`, exactly as stored."""
    return (
        df.groupBy(by)
        .agg(F.count(F.lit(1)).cast("long").alias("total_transactions"), _label_sum(label).alias("fraud_count"))
        .withColumn("fraud_rate_pct", exact_pct("fraud_count", "total_transactions"))
    )


def fraud_rate_by_type(txns: DataFrame) -> DataFrame:
    return rate_by(txns, "payment_format", "is_laundering")


def hourly_pattern_analysis(txns: DataFrame) -> DataFrame:
    return txns.groupBy(F.hour("timestamp").cast("int").alias("hour_of_day"), "payment_format").agg(
        F.count(F.lit(1)).cast("long").alias("transaction_count"),
        F.avg("amount_paid").alias("avg_amount"),
        _label_sum().alias("fraud_count"),
    )


def high_risk_accounts(txns: DataFrame, min_count: int = 2) -> DataFrame:
    return (
        txns.where(F.col("risk_flag"))
        .groupBy(F.col("account").alias("account_id"))
        .agg(F.count(F.lit(1)).cast("long").alias("n"), money_sum("amount_paid").alias("total_amount_transacted"))
        .where(F.col("n") >= min_count)
        .select(
            "account_id",
            F.col("n").alias("total_transactions"),
            F.col("n").alias("indicator_count"),
            "total_amount_transacted",
        )
    )


def indicator_columns() -> list:
    return [
        F.col("account").alias("account_id"),
        "from_bank",
        "to_bank",
        "payment_format",
        F.col("amount_paid").alias("amount"),
        "receiving_currency",
        "payment_currency",
        "is_cross_currency",
        "is_high_value_wire",
        F.col("is_laundering").alias("is_fraud"),
        F.col("timestamp").alias("txn_time"),
    ]


def aml_risk_indicators(txns: DataFrame) -> DataFrame:
    """Every silver payment renamed as the detector's input row."""
    return txns.select(*indicator_columns())


def flagged_account_transactions(txns: DataFrame) -> DataFrame:
    """Whole history of each sender with at least one risk-flagged payment.

    The flagged senders are a distinct set, so a left-semi join keeps each
    payment at most once; adaptive execution splits the hot sender's partition.
    """
    flagged = txns.where(F.col("risk_flag")).select("account").distinct()
    return txns.join(flagged, "account", "left_semi").select(
        F.col("account").alias("account_id"),
        "from_bank",
        "to_bank",
        "payment_format",
        F.col("amount_paid").alias("amount"),
        "payment_currency",
        "receiving_currency",
        "is_cross_currency",
        "is_high_value_wire",
        F.col("is_laundering").alias("is_fraud"),
        "risk_flag",
        F.col("timestamp").alias("txn_time"),
    )


QUEUE_COLUMNS = [
    "account_id",
    "entity_name",
    "bank_name",
    "indicator_count",
    "total_amount",
    "max_amount",
    "cross_currency_count",
    "high_value_wire_count",
    "is_laundering",
    "txn_formats",
    "flag_confirmed_fraud",
    "flag_multi_risk",
    "priority_score",
]


def flagged_account_stats(txns: DataFrame, by: tuple = ()) -> DataFrame:
    """Per sender over its risk-flagged payments; the queue's aggregation step.

    `total_exact` is the exact decimal total, kept so that merged partial
    results (as in the streaming queue) stay exact.  `by` adds grouping
    columns, such as the snapshot date when runs are compared.
    """
    return (
        txns.where(F.col("risk_flag"))
        .groupBy(*by, F.col("account").alias("account_id"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("indicator_count"),
            F.sum(F.col("amount_paid").cast(MONEY)).alias("total_exact"),
            F.max("amount_paid").alias("max_paid"),
            _true_count("is_cross_currency").alias("cross_currency_count"),
            _true_count("is_high_value_wire").alias("high_value_wire_count"),
            F.max("is_laundering").cast("int").alias("is_laundering"),
            F.array_sort(F.collect_set("payment_format")).alias("txn_formats"),
        )
    )


def qualifies() -> "F.Column":
    return (F.col("is_laundering") == 1) | (F.col("indicator_count") >= 2)


def priority_expr() -> "F.Column":
    """Base 90/80/70 plus a log-scale boost of up to 20 for the flagged total, capped at 100."""
    laundering = F.col("is_laundering") == 1
    multi = F.col("indicator_count") >= 2
    base = F.when(laundering & multi, 90).when(laundering, 80).otherwise(70)
    total = F.col("total_exact").cast("double")
    raw_boost = (F.log10(F.greatest(total, F.lit(1.0))) - 4) / 3 * 20
    boost = F.least(F.greatest(raw_boost.cast("int"), F.lit(0)), F.lit(20))
    return F.least(base + boost, F.lit(100)).cast("int")


def score_queue(stats: DataFrame, accounts: DataFrame) -> DataFrame:
    """Select, score and name queue accounts from their flagged statistics."""
    multi = F.col("indicator_count") >= 2
    names = accounts.select(
        F.col("account_number").alias("account_id"), "entity_name", "bank_name"
    )
    return (
        stats.where(qualifies())
        .withColumn("priority_score", priority_expr())
        .join(names, "account_id", "left")
        .select(
            "account_id",
            "entity_name",
            "bank_name",
            "indicator_count",
            round_money(F.col("total_exact")).alias("total_amount"),
            round_money(F.col("max_paid")).alias("max_amount"),
            "cross_currency_count",
            "high_value_wire_count",
            "is_laundering",
            "txn_formats",
            F.col("is_laundering").alias("flag_confirmed_fraud"),
            multi.cast("int").alias("flag_multi_risk"),
            "priority_score",
        )
    )


def investigation_queue(txns: DataFrame, accounts: DataFrame, ordered: bool = True) -> DataFrame:
    """Sender accounts ranked for investigation.

    Over risk-flagged payments only: accounts with confirmed laundering or at
    least two flags qualify; base 90/80/70 plus up to 20 points for a large
    flagged total (log scale), capped at 100.  Names come from the silver
    accounts.  The aggregation reduces the fact table to one row per account
    before the join, so the join is account-sized and free of payment skew.
    """
    out = score_queue(flagged_account_stats(txns), accounts)
    if ordered:
        out = out.orderBy(F.col("priority_score").desc(), F.col("total_amount").desc(), F.col("account_id"))
    return out


def entity_laundering_profile(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Volume, labels and banks per owning entity of the sender account.

    Payments are first reduced to one row per (sender, sending bank), so the
    join to accounts and the distinct-bank count work on far fewer rows.
    """
    per_sender = txns.groupBy("account", "from_bank").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("amount_paid").cast(MONEY)).alias("_vol"),
        _label_sum().alias("_lab"),
    )
    owners = accounts.select(F.col("account_number").alias("account"), "entity_type_encoded", "entity_name")
    grouped = (
        per_sender.join(owners, "account", "left")
        .groupBy("entity_type_encoded", "entity_name")
        .agg(
            F.sum("_n").cast("long").alias("transaction_count"),
            F.sum("_vol").cast("double").alias("total_volume_usd"),
            F.sum("_lab").cast("long").alias("laundering_count"),
            F.count_distinct("from_bank").cast("long").alias("banks_involved"),
        )
    )
    return grouped.select(
        F.col("entity_type_encoded").cast("int"),
        "entity_name",
        "transaction_count",
        "total_volume_usd",
        "laundering_count",
        exact_pct("laundering_count", "transaction_count").alias("laundering_rate_pct"),
        "banks_involved",
    )


def _institution(bank_col: str):
    return F.concat(F.lit("Institution "), F.col(bank_col).cast("string"))


def cross_bank_flow(txns: DataFrame, accounts: DataFrame, min_txns: int = 100, top_n: int | None = None) -> DataFrame:
    """Bank-to-bank corridors above `min_txns` payments, with named banks.

    A corridor's bank names come from its smallest sender and receiver account.
    The corridor table is tiny next to the payments, so the name lookups join
    corridor-sized inputs only.
    """
    corridors = (
        txns.groupBy("from_bank", "to_bank")
        .agg(
            F.count(F.lit(1)).cast("long").alias("transaction_count"),
            money_sum("amount_paid").alias("total_volume_usd"),
            _label_sum().alias("laundering_count"),
            _true_count("is_cross_currency").alias("cross_currency_count"),
            F.min("account").alias("_from_acct"),
            F.min("account_1").alias("_to_acct"),
        )
        .where(F.col("transaction_count") > min_txns)
    )
    names = accounts.select("account_number", "bank_name")
    from_names = names.select(F.col("account_number").alias("_from_acct"), F.col("bank_name").alias("_from_name"))
    to_names = names.select(F.col("account_number").alias("_to_acct"), F.col("bank_name").alias("_to_name"))
    out = (
        corridors.join(from_names, "_from_acct", "left")
        .join(to_names, "_to_acct", "left")
        .select(
            "from_bank",
            "to_bank",
            "transaction_count",
            "total_volume_usd",
            "laundering_count",
            exact_pct("laundering_count", "transaction_count").alias("laundering_rate_pct"),
            "cross_currency_count",
            F.coalesce(F.col("_from_name"), _institution("from_bank")).alias("from_bank_name"),
            F.coalesce(F.col("_to_name"), _institution("to_bank")).alias("to_bank_name"),
        )
    )
    if top_n is not None:
        out = out.orderBy(F.col("laundering_count").desc(), "from_bank", "to_bank").limit(top_n)
    return out


def transaction_market_context(
    txns: DataFrame, prices: DataFrame, tickers=("JPM", "GS"), window: int = 10
) -> DataFrame:
    """Daily laundering totals beside two bank stocks, a stress flag and intensity.

    Days are few (one row per calendar date), so the trailing mean runs in one
    ordered window over the daily table; prices are pivoted to one row per date
    before the join.
    """
    days = daily_totals(txns, with_senders=False)
    wanted = list(tickers)
    bars = (
        prices.where(F.col("ticker").isin(*wanted))
        .groupBy("date")
        .pivot("ticker", wanted)
        .agg(F.first("close").alias("close"), F.first("daily_return").alias("ret"), F.first("price_range").alias("rng"))
    )
    out = days.join(bars, days.transaction_date == bars.date, "left")
    cols = ["transaction_date", "total_transactions", "total_volume_usd", "laundering_count", "laundering_rate_pct",
            "cross_currency_count", "high_value_wire_count"]
    sel = [F.col(c) for c in cols]
    stress = F.lit(True)
    for t in wanted:
        p = t.lower()
        sel += [
            F.col(f"{t}_close").alias(f"{p}_close"),
            F.col(f"{t}_ret").alias(f"{p}_daily_return_pct"),
            F.col(f"{t}_rng").alias(f"{p}_volatility"),
        ]
        stress = stress & (F.col(f"{t}_ret") < 0)
    sel.append(F.coalesce(stress, F.lit(False)).alias("is_market_stress_day"))
    w = Window.orderBy("transaction_date").rowsBetween(1 - window, 0)
    trailing_sum = F.sum("laundering_count").over(w)
    trailing_n = F.count(F.lit(1)).over(w)
    # count / (sum / n) = count * n / sum, rounded half up on integers.
    intensity = exact_ratio(F.col("laundering_count") * trailing_n, trailing_sum)
    sel.append(intensity.alias("laundering_intensity_vs_10d_avg"))
    return out.select(*sel)
