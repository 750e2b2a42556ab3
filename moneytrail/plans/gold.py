"""Gold marts as queries over a folder of landed tables.

Each function takes `(spark, root)` and returns the mart lazily, built on the
cleaned silver rows.  `build_gold_marts` stores every mart from the stored
silver tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneytrail import tables
from moneytrail.operators import balance as bal
from moneytrail.operators import marts
from moneytrail.operators import prices as px
from moneytrail.plans.silver import (
    PCT_SQL,
    SILVER_ACCOUNTS_CTE,
    SILVER_BALANCE_CTE,
    SILVER_PAYMENTS_CTE,
    SILVER_PRICES_CTE,
    reused_silver,
    silver_account_rows,
    silver_balance_rows,
    silver_price_rows,
    silver_transaction_rows,
    with_silver,
)


def daily_transaction_summary(spark: SparkSession, root: str) -> DataFrame:
    return marts.daily_transaction_summary(silver_transaction_rows(spark, root))


def approx_daily_unique_senders(spark: SparkSession, root: str) -> DataFrame:
    return marts.approx_daily_unique_senders(silver_transaction_rows(spark, root))


def fraud_rate_by_type(spark: SparkSession, root: str) -> DataFrame:
    return marts.fraud_rate_by_type(silver_transaction_rows(spark, root))


def balance_fraud_rate_by_type(spark: SparkSession, root: str) -> DataFrame:
    return bal.fraud_rate_by_type(silver_balance_rows(spark, root))


def hourly_pattern_analysis(spark: SparkSession, root: str) -> DataFrame:
    return marts.hourly_pattern_analysis(silver_transaction_rows(spark, root))


def high_risk_accounts(spark: SparkSession, root: str) -> DataFrame:
    return marts.high_risk_accounts(silver_transaction_rows(spark, root))


def aml_risk_indicators(spark: SparkSession, root: str) -> DataFrame:
    return marts.aml_risk_indicators(silver_transaction_rows(spark, root))


def flagged_account_transactions(spark: SparkSession, root: str) -> DataFrame:
    return marts.flagged_account_transactions(reused_silver(spark, root))


def investigation_queue(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: which sender accounts to investigate first."""
    return marts.investigation_queue(silver_transaction_rows(spark, root), silver_account_rows(spark, root))


def entity_laundering_profile(spark: SparkSession, root: str) -> DataFrame:
    return marts.entity_laundering_profile(silver_transaction_rows(spark, root), silver_account_rows(spark, root))


def cross_bank_flow(spark: SparkSession, root: str) -> DataFrame:
    return marts.cross_bank_flow(silver_transaction_rows(spark, root), silver_account_rows(spark, root))


def daily_stock_summary(spark: SparkSession, root: str) -> DataFrame:
    return px.daily_stock_summary(silver_price_rows(spark, root))


def moving_averages(spark: SparkSession, root: str) -> DataFrame:
    return px.moving_averages(silver_price_rows(spark, root))


def volatility_metrics(spark: SparkSession, root: str) -> DataFrame:
    return px.volatility_metrics(silver_price_rows(spark, root))


def stocks_performance_ranking(spark: SparkSession, root: str) -> DataFrame:
    return px.stocks_performance_ranking(silver_price_rows(spark, root))


def ticker_summary(spark: SparkSession, root: str) -> DataFrame:
    return px.ticker_summary(silver_price_rows(spark, root))


def price_failed_rows(spark: SparkSession, root: str) -> DataFrame:
    return px.price_failed_rows(silver_price_rows(spark, root))


def transaction_market_context(spark: SparkSession, root: str) -> DataFrame:
    return marts.transaction_market_context(silver_transaction_rows(spark, root), silver_price_rows(spark, root))


def balance_discrepancy_summary(spark: SparkSession, root: str) -> DataFrame:
    return bal.balance_discrepancy_summary(silver_balance_rows(spark, root))


def repeat_discrepancy_accounts(spark: SparkSession, root: str) -> DataFrame:
    return bal.repeat_discrepancy_accounts(silver_balance_rows(spark, root))


GOLD_MART_NAMES = (
    "daily_transaction_summary",
    "fraud_rate_by_type",
    "hourly_pattern_analysis",
    "high_risk_accounts",
    "aml_risk_indicators",
    "flagged_account_transactions",
    "investigation_queue",
    "entity_laundering_profile",
    "cross_bank_flow",
    "daily_stock_summary",
    "moving_averages",
    "volatility_metrics",
    "stocks_performance_ranking",
    "transaction_market_context",
)


def gold_marts(txns: DataFrame, accounts: DataFrame, prices: DataFrame) -> dict[str, DataFrame]:
    """Every gold mart with default parameters, from silver inputs."""
    return {
        "daily_transaction_summary": marts.daily_transaction_summary(txns),
        "fraud_rate_by_type": marts.fraud_rate_by_type(txns),
        "hourly_pattern_analysis": marts.hourly_pattern_analysis(txns),
        "high_risk_accounts": marts.high_risk_accounts(txns),
        "aml_risk_indicators": marts.aml_risk_indicators(txns),
        "flagged_account_transactions": marts.flagged_account_transactions(txns),
        "investigation_queue": marts.investigation_queue(txns, accounts, ordered=False),
        "entity_laundering_profile": marts.entity_laundering_profile(txns, accounts),
        "cross_bank_flow": marts.cross_bank_flow(txns, accounts),
        "daily_stock_summary": px.daily_stock_summary(prices),
        "moving_averages": px.moving_averages(prices),
        "volatility_metrics": px.volatility_metrics(prices),
        "stocks_performance_ranking": px.stocks_performance_ranking(prices),
        "transaction_market_context": marts.transaction_market_context(txns, prices),
    }


# --- reference SQL (DuckDB dialect) over the landed tables --------------------
# Plain restatements of each mart; tests compare the Spark marts with them.

_PAY = with_silver(SILVER_PAYMENTS_CTE)
_PAY_ACC = with_silver(SILVER_PAYMENTS_CTE, SILVER_ACCOUNTS_CTE)
_PX = with_silver(SILVER_PRICES_CTE)
_BAL = with_silver(SILVER_BALANCE_CTE)
_MONEY = "CAST(sum(CAST({c} AS DECIMAL(20,2))) AS DOUBLE)"

DAILY_TRANSACTION_SUMMARY_SQL = _PAY + """
, d AS (
  SELECT CAST(timestamp AS DATE) AS transaction_date, count(*) AS total_transactions,
         """ + _MONEY.format(c="amount_paid") + """ AS total_volume_usd,
         coalesce(sum(is_laundering), 0) AS laundering_count, count(DISTINCT account) AS unique_senders,
         count_if(coalesce(is_cross_currency, false)) AS cross_currency_count,
         count_if(coalesce(is_high_value_wire, false)) AS high_value_wire_count,
         count_if(payment_format = 'Wire') AS wire_transfer_count
  FROM silver_transactions GROUP BY 1
)
SELECT transaction_date, total_transactions, total_volume_usd, laundering_count,
       """ + PCT_SQL.format(num="laundering_count", den="total_transactions") + """ AS laundering_rate_pct,
       unique_senders, cross_currency_count, high_value_wire_count, wire_transfer_count
FROM d
"""

FRAUD_RATE_BY_TYPE_SQL = _PAY + """
, r AS (SELECT payment_format, count(*) AS total_transactions, coalesce(sum(is_laundering), 0) AS fraud_count
        FROM silver_transactions GROUP BY payment_format)
SELECT payment_format, total_transactions, fraud_count,
       """ + PCT_SQL.format(num="fraud_count", den="total_transactions") + """ AS fraud_rate_pct
FROM r
"""

BALANCE_FRAUD_RATE_BY_TYPE_SQL = _BAL + """
, r AS (SELECT type, count(*) AS total_transactions, coalesce(sum(isFraud), 0) AS fraud_count
        FROM silver_balance GROUP BY type)
SELECT type, total_transactions, fraud_count,
       """ + PCT_SQL.format(num="fraud_count", den="total_transactions") + """ AS fraud_rate_pct
FROM r
"""

HOURLY_PATTERN_ANALYSIS_SQL = _PAY + """
SELECT CAST(hour(timestamp) AS INTEGER) AS hour_of_day, payment_format, count(*) AS transaction_count,
       avg(amount_paid) AS avg_amount, coalesce(sum(is_laundering), 0) AS fraud_count
FROM silver_transactions GROUP BY 1, 2
"""

HIGH_RISK_ACCOUNTS_SQL = _PAY + """
SELECT account AS account_id, count(*) AS total_transactions, count(*) AS indicator_count,
       """ + _MONEY.format(c="amount_paid") + """ AS total_amount_transacted
FROM silver_transactions WHERE risk_flag GROUP BY account HAVING count(*) >= 2
"""

AML_RISK_INDICATORS_SQL = _PAY + """
SELECT account AS account_id, from_bank, to_bank, payment_format, amount_paid AS amount, receiving_currency,
       payment_currency, is_cross_currency, is_high_value_wire, is_laundering AS is_fraud, timestamp AS txn_time
FROM silver_transactions
"""

FLAGGED_ACCOUNT_TRANSACTIONS_SQL = _PAY + """
SELECT account AS account_id, from_bank, to_bank, payment_format, amount_paid AS amount, payment_currency,
       receiving_currency, is_cross_currency, is_high_value_wire, is_laundering AS is_fraud, risk_flag,
       timestamp AS txn_time
FROM silver_transactions
WHERE account IN (SELECT account FROM silver_transactions WHERE risk_flag)
"""

INVESTIGATION_QUEUE_CTE = """
q_stats AS (
  SELECT account AS account_id, count(*) AS indicator_count,
         sum(CAST(amount_paid AS DECIMAL(20,2))) AS total_exact, max(amount_paid) AS max_paid,
         count_if(coalesce(is_cross_currency, false)) AS cross_currency_count,
         count_if(coalesce(is_high_value_wire, false)) AS high_value_wire_count,
         max(is_laundering) AS is_laundering, list_sort(list_distinct(list(payment_format))) AS txn_formats
  FROM silver_transactions WHERE risk_flag GROUP BY account
), investigation_queue AS (
  SELECT s.account_id, a.entity_name, a.bank_name, indicator_count,
         CAST(round(total_exact, 2) AS DOUBLE) AS total_amount,
         CAST(round(CAST(max_paid AS DECIMAL(38,6)), 2) AS DOUBLE) AS max_amount,
         cross_currency_count, high_value_wire_count, is_laundering, txn_formats,
         is_laundering AS flag_confirmed_fraud,
         CASE WHEN indicator_count >= 2 THEN 1 ELSE 0 END AS flag_multi_risk,
         CAST(least(CASE WHEN is_laundering = 1 AND indicator_count >= 2 THEN 90
                         WHEN is_laundering = 1 THEN 80 ELSE 70 END
                    + greatest(least(CAST(trunc((log10(greatest(CAST(total_exact AS DOUBLE), 1)) - 4) / 3 * 20) AS INTEGER), 20), 0),
                    100) AS INTEGER) AS priority_score
  FROM q_stats s LEFT JOIN silver_accounts a ON a.account_number = s.account_id
  WHERE is_laundering = 1 OR indicator_count >= 2
)"""

INVESTIGATION_QUEUE_SQL = with_silver(SILVER_PAYMENTS_CTE, SILVER_ACCOUNTS_CTE, INVESTIGATION_QUEUE_CTE) + """
SELECT * FROM investigation_queue ORDER BY priority_score DESC, total_amount DESC, account_id
"""

ENTITY_LAUNDERING_PROFILE_CTE = """
entity_profile AS (
  SELECT a.entity_type_encoded, a.entity_name, count(*) AS transaction_count,
         CAST(sum(CAST(t.amount_paid AS DECIMAL(20,2))) AS DOUBLE) AS total_volume_usd,
         coalesce(sum(t.is_laundering), 0) AS laundering_count, count(DISTINCT t.from_bank) AS banks_involved
  FROM silver_transactions t LEFT JOIN silver_accounts a ON t.account = a.account_number
  GROUP BY 1, 2
), entity_laundering_profile AS (
  SELECT entity_type_encoded, entity_name, transaction_count, total_volume_usd, laundering_count,
         """ + PCT_SQL.format(num="laundering_count", den="transaction_count") + """ AS laundering_rate_pct,
         banks_involved
  FROM entity_profile
)"""

ENTITY_LAUNDERING_PROFILE_SQL = with_silver(SILVER_PAYMENTS_CTE, SILVER_ACCOUNTS_CTE, ENTITY_LAUNDERING_PROFILE_CTE) + """
SELECT * FROM entity_laundering_profile
"""

CROSS_BANK_FLOW_CTE = """
corridor_stats AS (
  SELECT from_bank, to_bank, count(*) AS transaction_count,
         CAST(sum(CAST(amount_paid AS DECIMAL(20,2))) AS DOUBLE) AS total_volume_usd,
         coalesce(sum(is_laundering), 0) AS laundering_count,
         count_if(coalesce(is_cross_currency, false)) AS cross_currency_count,
         min(account) AS from_acct, min(account_1) AS to_acct
  FROM silver_transactions GROUP BY 1, 2 HAVING count(*) > 100
), cross_bank_flow AS (
  SELECT c.from_bank, c.to_bank, transaction_count, total_volume_usd, laundering_count,
         """ + PCT_SQL.format(num="laundering_count", den="transaction_count") + """ AS laundering_rate_pct,
         cross_currency_count,
         coalesce(fa.bank_name, 'Institution ' || CAST(c.from_bank AS VARCHAR)) AS from_bank_name,
         coalesce(ta.bank_name, 'Institution ' || CAST(c.to_bank AS VARCHAR)) AS to_bank_name
  FROM corridor_stats c
  LEFT JOIN silver_accounts fa ON fa.account_number = c.from_acct
  LEFT JOIN silver_accounts ta ON ta.account_number = c.to_acct
)"""

CROSS_BANK_FLOW_SQL = with_silver(SILVER_PAYMENTS_CTE, SILVER_ACCOUNTS_CTE, CROSS_BANK_FLOW_CTE) + """
SELECT * FROM cross_bank_flow
"""

DAILY_STOCK_SUMMARY_SQL = _PX + """
SELECT date, ticker, open, high, low, close, volume, daily_return AS daily_return_pct FROM silver_prices
"""

MOVING_AVERAGES_SQL = _PX + """
SELECT ticker, date, close,
       avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma_7d,
       avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS ma_30d
FROM silver_prices
"""

VOLATILITY_METRICS_SQL = _PX + """
SELECT ticker, date, close,
       stddev_samp(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS volatility_7d,
       stddev_samp(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS volatility_30d
FROM silver_prices
"""

STOCKS_PERFORMANCE_RANKING_CTE = """
perf AS (
  SELECT ticker,
         (SELECT close FROM silver_prices p2 WHERE p2.ticker = p.ticker ORDER BY date LIMIT 1) AS s,
         (SELECT close FROM silver_prices p2 WHERE p2.ticker = p.ticker ORDER BY date DESC LIMIT 1) AS l,
         max(close) AS peak, min(close) AS trough, avg(daily_return) AS avg_ret, count(*) AS trading_days
  FROM silver_prices p GROUP BY ticker
), stocks_performance_ranking AS (
  SELECT ticker, round(s, 2) AS start_price, round(l, 2) AS latest_price, round(peak, 2) AS peak_price,
         round(trough, 2) AS trough_price,
         CASE WHEN s <> 0 THEN round((l - s) / s * 100, 4) END AS total_return_pct,
         round(avg_ret, 4) AS avg_daily_return_pct, trading_days,
         CAST(rank() OVER (ORDER BY CASE WHEN s <> 0 THEN round((l - s) / s * 100, 4) END DESC NULLS LAST) AS INTEGER)
             AS performance_rank
  FROM perf
)"""

STOCKS_PERFORMANCE_RANKING_SQL = with_silver(SILVER_PRICES_CTE, STOCKS_PERFORMANCE_RANKING_CTE) + """
SELECT * FROM stocks_performance_ranking
"""

TICKER_SUMMARY_SQL = _PX + """
SELECT ticker, count(*) AS trading_days, round(avg(close), 2) AS avg_close,
       round(avg(daily_return), 4) AS avg_daily_return_pct, round(avg(price_range), 2) AS avg_daily_range,
       count_if(is_positive_day) AS positive_days
FROM silver_prices GROUP BY ticker
"""

PRICE_FAILED_ROWS_SQL = _PX + """
SELECT ticker, date, open, high, low, close FROM silver_prices WHERE high < low
"""

TRANSACTION_MARKET_CONTEXT_CTE = """
mc_days AS (
  SELECT CAST(timestamp AS DATE) AS transaction_date, count(*) AS total_transactions,
         CAST(sum(CAST(amount_paid AS DECIMAL(20,2))) AS DOUBLE) AS total_volume_usd,
         coalesce(sum(is_laundering), 0) AS laundering_count,
         count_if(coalesce(is_cross_currency, false)) AS cross_currency_count,
         count_if(coalesce(is_high_value_wire, false)) AS high_value_wire_count
  FROM silver_transactions GROUP BY 1
), mc_joined AS (
  SELECT d.*, """ + PCT_SQL.format(num="laundering_count", den="total_transactions") + """ AS laundering_rate_pct,
         j.close AS jpm_close, j.daily_return AS jpm_daily_return_pct, j.price_range AS jpm_volatility,
         g.close AS gs_close, g.daily_return AS gs_daily_return_pct, g.price_range AS gs_volatility,
         sum(laundering_count) OVER w AS win_sum, count(*) OVER w AS win_n
  FROM mc_days d
  LEFT JOIN silver_prices j ON j.ticker = 'JPM' AND j.date = d.transaction_date
  LEFT JOIN silver_prices g ON g.ticker = 'GS' AND g.date = d.transaction_date
  WINDOW w AS (ORDER BY d.transaction_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
), transaction_market_context AS (
  SELECT transaction_date, total_transactions, total_volume_usd, laundering_count, laundering_rate_pct,
         cross_currency_count, high_value_wire_count, jpm_close, jpm_daily_return_pct, jpm_volatility,
         gs_close, gs_daily_return_pct, gs_volatility,
         coalesce(jpm_daily_return_pct < 0 AND gs_daily_return_pct < 0, false) AS is_market_stress_day,
         CASE WHEN win_sum > 0 THEN (laundering_count * win_n * 20000 + win_sum) // (2 * win_sum) / 10000.0 END
             AS laundering_intensity_vs_10d_avg
  FROM mc_joined
)"""

TRANSACTION_MARKET_CONTEXT_SQL = with_silver(SILVER_PAYMENTS_CTE, SILVER_PRICES_CTE, TRANSACTION_MARKET_CONTEXT_CTE) + """
SELECT * FROM transaction_market_context
"""

BALANCE_DISCREPANCY_SUMMARY_SQL = _BAL + """
SELECT nameOrig AS account_id, type, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest,
       isFraud AS is_fraud, oldbalanceOrg - amount - newbalanceOrig AS balance_gap
FROM silver_balance WHERE is_balance_discrepancy
"""

REPEAT_DISCREPANCY_ACCOUNTS_SQL = _BAL + """
SELECT nameOrig AS account_id, count(*) AS total_transactions, count(*) AS discrepancy_count,
       sum(amount) AS total_amount_transacted
FROM silver_balance WHERE is_balance_discrepancy GROUP BY nameOrig HAVING count(*) >= 2
"""
