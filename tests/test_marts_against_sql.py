"""Spark marts against plain SQL restatements, on a sample and on odd rows."""

import pytest

from moneytrail.plans import gold, silver
from tests.compare import assert_same_rows
from tests.conftest import data_root

CASES = [
    ("dedupe_transactions", silver.dedupe_transactions, silver.DEDUPE_TRANSACTIONS_SQL),
    ("augment_wire_labels", silver.augment_wire_labels, silver.AUGMENT_WIRE_LABELS_SQL),
    ("label_audit", silver.label_audit, silver.LABEL_AUDIT_SQL),
    ("account_profile", silver.account_profile, silver.ACCOUNT_PROFILE_SQL),
    ("daily_transaction_summary", gold.daily_transaction_summary, gold.DAILY_TRANSACTION_SUMMARY_SQL),
    ("fraud_rate_by_type", gold.fraud_rate_by_type, gold.FRAUD_RATE_BY_TYPE_SQL),
    ("balance_fraud_rate_by_type", gold.balance_fraud_rate_by_type, gold.BALANCE_FRAUD_RATE_BY_TYPE_SQL),
    ("hourly_pattern_analysis", gold.hourly_pattern_analysis, gold.HOURLY_PATTERN_ANALYSIS_SQL),
    ("high_risk_accounts", gold.high_risk_accounts, gold.HIGH_RISK_ACCOUNTS_SQL),
    ("aml_risk_indicators", gold.aml_risk_indicators, gold.AML_RISK_INDICATORS_SQL),
    ("flagged_account_transactions", gold.flagged_account_transactions, gold.FLAGGED_ACCOUNT_TRANSACTIONS_SQL),
    ("investigation_queue", gold.investigation_queue, gold.INVESTIGATION_QUEUE_SQL),
    ("entity_laundering_profile", gold.entity_laundering_profile, gold.ENTITY_LAUNDERING_PROFILE_SQL),
    ("cross_bank_flow", gold.cross_bank_flow, gold.CROSS_BANK_FLOW_SQL),
    ("daily_stock_summary", gold.daily_stock_summary, gold.DAILY_STOCK_SUMMARY_SQL),
    ("moving_averages", gold.moving_averages, gold.MOVING_AVERAGES_SQL),
    ("volatility_metrics", gold.volatility_metrics, gold.VOLATILITY_METRICS_SQL),
    ("stocks_performance_ranking", gold.stocks_performance_ranking, gold.STOCKS_PERFORMANCE_RANKING_SQL),
    ("ticker_summary", gold.ticker_summary, gold.TICKER_SUMMARY_SQL),
    ("price_failed_rows", gold.price_failed_rows, gold.PRICE_FAILED_ROWS_SQL),
    ("transaction_market_context", gold.transaction_market_context, gold.TRANSACTION_MARKET_CONTEXT_SQL),
    ("balance_discrepancy_summary", gold.balance_discrepancy_summary, gold.BALANCE_DISCREPANCY_SUMMARY_SQL),
    ("repeat_discrepancy_accounts", gold.repeat_discrepancy_accounts, gold.REPEAT_DISCREPANCY_ACCOUNTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_mart_matches_sql(spark, folder, name, query, sql):
    root = data_root(folder)
    assert_same_rows(query(spark, root), root, sql)


def test_queue_order_matches_sql(spark):
    root = data_root("sf0.01")
    assert_same_rows(gold.investigation_queue(spark, root), root, gold.INVESTIGATION_QUEUE_SQL, ordered=True)
