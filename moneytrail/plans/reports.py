"""Portfolio reports and data-quality scans as queries over landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneytrail import tables
from moneytrail.operators import balance as bal
from moneytrail.operators import marts
from moneytrail.operators import payments as pay
from moneytrail.operators import portfolio as pf
from moneytrail.operators import prices as px
from moneytrail.operators import quality as dq
from moneytrail.plans import gold
from moneytrail.plans.silver import (
    reused_silver,
    silver_account_rows,
    silver_balance_rows,
    silver_price_rows,
    silver_transaction_rows,
)


def headline_kpis(spark: SparkSession, root: str) -> DataFrame:
    txns = reused_silver(spark, root)
    return pf.headline_kpis(marts.fraud_rate_by_type(txns), marts.high_risk_accounts(txns))


def format_severity(spark: SparkSession, root: str) -> DataFrame:
    return pf.format_severity(gold.fraud_rate_by_type(spark, root))


def top_risk_accounts(spark: SparkSession, root: str) -> DataFrame:
    return pf.top_risk_accounts(gold.high_risk_accounts(spark, root))


def systemic_risk_summary(spark: SparkSession, root: str) -> DataFrame:
    queue = marts.investigation_queue(silver_transaction_rows(spark, root), silver_account_rows(spark, root), ordered=False)
    return pf.systemic_risk_summary(queue)


def typology_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return pf.typology_breakdown(gold.fraud_rate_by_type(spark, root))


def market_stress_comparison(spark: SparkSession, root: str) -> DataFrame:
    return pf.market_stress_comparison(gold.transaction_market_context(spark, root))


def recent_market_summary(spark: SparkSession, root: str) -> DataFrame:
    return pf.recent_market_summary(gold.transaction_market_context(spark, root))


def entity_type_risk(spark: SparkSession, root: str) -> DataFrame:
    return pf.entity_type_risk(gold.entity_laundering_profile(spark, root))


def hottest_corridors(spark: SparkSession, root: str) -> DataFrame:
    return pf.hottest_corridors(gold.cross_bank_flow(spark, root))


def top_named_corridors(spark: SparkSession, root: str) -> DataFrame:
    return pf.top_named_corridors(gold.cross_bank_flow(spark, root))


def peak_laundering_hours(spark: SparkSession, root: str) -> DataFrame:
    return pf.peak_laundering_hours(gold.hourly_pattern_analysis(spark, root))


def stock_trend_labels(spark: SparkSession, root: str) -> DataFrame:
    return pf.stock_trend_labels(gold.stocks_performance_ranking(spark, root))


def quality_scan_balance(spark: SparkSession, root: str) -> DataFrame:
    """The stored balance checks, reported and never raised."""
    return dq.run_checks(silver_balance_rows(spark, root), dq.balance_suite(), on_fail="warn", suite="balance")


def quality_scan_prices(spark: SparkSession, root: str) -> DataFrame:
    """The stored price checks; failing bars are available as `price_failed_rows`."""
    return dq.run_checks(silver_price_rows(spark, root), dq.price_suite(), on_fail="warn", suite="prices")


def mart_tests(spark: SparkSession, root: str) -> DataFrame:
    """The stored mart tests; failures are logged and never raised."""
    built = gold.gold_marts(reused_silver(spark, root), silver_account_rows(spark, root), silver_price_rows(spark, root))
    return dq.run_mart_tests(built)


def volume_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return dq.volume_anomalies(gold.daily_transaction_summary(spark, root))


def daily_amount_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return dq.column_anomalies(
        silver_transaction_rows(spark, root), "amount_paid", F.to_date("timestamp"), period_name="transaction_date"
    )


def profile_table(spark: SparkSession, root: str) -> DataFrame:
    return dq.profile_table(tables.read(spark, root, "payments"))


def priority_score_anomalies(spark: SparkSession, root: str, history: int = 14) -> DataFrame:
    """Drift of the queue's priority score: the stored nightly runs, and today's queue as the newest run."""
    today = gold.investigation_queue(spark, root).select("account_id", "priority_score")
    newest = tables.read(spark, root, "payments").select(F.max("load_date").alias("run_date"))
    runs = tables.read(spark, root, "queue_history").select("run_date", "account_id", "priority_score")
    return dq.run_drift(runs.unionByName(today.crossJoin(F.broadcast(newest))), "priority_score", "run_date", "account_id", history)
