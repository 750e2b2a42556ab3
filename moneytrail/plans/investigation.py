"""Investigation jobs over every flagged account at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneytrail.operators import features as feat
from moneytrail.operators import investigation as inv
from moneytrail.operators import marts
from moneytrail.operators import portfolio as pf
from moneytrail.operators import prices as px
from moneytrail.plans import detection
from moneytrail.plans.silver import reused_silver, silver_account_rows, silver_price_rows
from moneytrail.sources.catalog import store_rows, store_rows_by


def _silver(spark: SparkSession, root: str):
    """Silver payments (stored once, as several branches read them) and accounts."""
    return reused_silver(spark, root), silver_account_rows(spark, root)


def history_of(txns: DataFrame, accounts: DataFrame, last_n: int = 100, account_ids=None) -> DataFrame:
    corridors = marts.cross_bank_flow(txns, accounts)
    return inv.account_history(marts.flagged_account_transactions(txns), accounts, corridors, last_n, account_ids)


def account_history(spark: SparkSession, root: str) -> DataFrame:
    return history_of(*_silver(spark, root))


def account_activity(spark: SparkSession, root: str) -> DataFrame:
    return inv.account_activity(account_history(spark, root))


def primary_corridor(spark: SparkSession, root: str) -> DataFrame:
    txns, accounts = _silver(spark, root)
    return inv.primary_corridor(history_of(txns, accounts), marts.cross_bank_flow(txns, accounts))


def account_entity_context(spark: SparkSession, root: str) -> DataFrame:
    txns, accounts = _silver(spark, root)
    queue = marts.investigation_queue(txns, accounts, ordered=False)
    return inv.account_entity_context(queue, marts.entity_laundering_profile(txns, accounts))


def peer_ranking(spark: SparkSession, root: str) -> DataFrame:
    txns, accounts = _silver(spark, root)
    return inv.peer_ranking(marts.investigation_queue(txns, accounts, ordered=False))


def tag_transactions(spark: SparkSession, root: str) -> DataFrame:
    return inv.tag_transactions(account_history(spark, root))


def account_hourly_activity(spark: SparkSession, root: str) -> DataFrame:
    return inv.account_hourly_activity(account_history(spark, root))


def account_amount_by_format(spark: SparkSession, root: str) -> DataFrame:
    return inv.account_amount_by_format(account_history(spark, root))


def dossier(
    history: DataFrame,
    corridors: DataFrame,
    queue: DataFrame,
    profile: DataFrame,
    alerts: DataFrame,
    rates: DataFrame,
    hourly: DataFrame,
    context: DataFrame,
    ranking: DataFrame,
) -> DataFrame:
    """One nested evidence record per flagged account.

    Per-account parts (activity, corridor, entity, alert evidence, reasons,
    score percentile, recent payments) are joined on the account; portfolio-wide
    context (peers, format severity, peak hours, market summary, stock trends)
    is a handful of rows, gathered into one row and attached by broadcast.
    """
    activity = inv.account_activity(history)
    corridor = inv.primary_corridor(history, corridors)
    entity = inv.account_entity_context(queue, profile)
    evidence = inv.account_evidence(alerts)
    reasons = inv.account_reasons(evidence).groupBy("account_id").agg(
        F.array_sort(F.collect_list(F.struct("reason_order", "reason", "strength", "signal_count"))).alias("reasons")
    )
    percentile = inv.account_score_percentile(alerts).select("account_id", "score_percentile")
    recent = history.groupBy("account_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct("rank", "txn_time", "from_bank_name", "to_bank_name", "payment_format", "amount",
                         "receiving_currency", "is_fraud", "corridor_risk_pct")
            )
        ).alias("recent_payments")
    )
    peers = inv.peer_ranking(queue)
    shared = (
        peers.agg(F.array_sort(F.collect_list(F.struct(*peers.columns))).alias("peers"))
        .crossJoin(pf.format_severity(rates).agg(F.array_sort(F.collect_list(F.struct("position", "payment_format", "fraud_count", "fraud_rate_pct", "severity"))).alias("format_severity")))
        .crossJoin(pf.peak_laundering_hours(hourly).agg(F.array_sort(F.collect_list(F.struct("position", "hour_of_day", "laundering_count", "label"))).alias("peak_hours")))
        .crossJoin(pf.recent_market_summary(context).select(F.struct("*").alias("market")))
        .crossJoin(pf.stock_trend_labels(ranking).agg(F.array_sort(F.collect_list(F.struct("performance_rank", "ticker", "total_return_pct", "trend"))).alias("stock_trends")))
    )
    q = queue.select("account_id", "priority_score", "indicator_count", "is_laundering", "entity_name", "bank_name")
    parts = [
        (activity, "activity"),
        (corridor, "primary_corridor"),
        (entity, "entity"),
        (evidence, "alert_evidence"),
    ]
    out = history.select("account_id").distinct().join(q, "account_id", "left")
    for part, name in parts:
        nested = part.select("account_id", F.struct(*[c for c in part.columns if c != "account_id"]).alias(name))
        out = out.join(nested, "account_id", "left")
    out = out.join(reasons, "account_id", "left").join(percentile, "account_id", "left").join(recent, "account_id", "left")
    return out.crossJoin(F.broadcast(shared))


def account_dossier(spark: SparkSession, root: str) -> DataFrame:
    """Dossiers over all payments; what several of their parts read is made once and stored.

    Histories hold a bounded number of payments an account, so they are dealt by account.
    """
    txns = reused_silver(spark, root)
    accounts = silver_account_rows(spark, root)
    prices = silver_price_rows(spark, root)
    corridors = store_rows(marts.cross_bank_flow(txns, accounts))
    queue = store_rows(marts.investigation_queue(txns, accounts, ordered=False))
    history = store_rows_by(inv.account_history(marts.flagged_account_transactions(txns), accounts, corridors), ["account_id"])
    alerts = store_rows(detection.detect_aml(feat.enrich_for_scoring(marts.aml_risk_indicators(txns), corridors, queue)))
    return dossier(
        history,
        corridors,
        queue,
        marts.entity_laundering_profile(txns, accounts),
        alerts,
        marts.fraud_rate_by_type(txns),
        marts.hourly_pattern_analysis(txns),
        marts.transaction_market_context(txns, prices),
        px.stocks_performance_ranking(prices),
    )
