"""Silver jobs: newest landed snapshot to cleaned tables.

`silver_*_rows` build the cleaned rows lazily (marts and reports compose on
them); the `build_silver_*` jobs also gate, store and export them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneytrail import tables
from moneytrail.operators import accounts as acc
from moneytrail.operators import balance as bal
from moneytrail.operators import payments as pay
from moneytrail.operators import prices as px
from moneytrail.operators import quality as dq
from moneytrail.sources.catalog import export_snapshot, replace_table, source_dir, source_table, store_rows

log = logging.getLogger("moneytrail")

SILVER_TABLES = {
    "payments": "silver.transactions",
    "bank_accounts": "silver.accounts",
    "price_bars": "silver.prices",
    "balance_transfers": "silver.balance",
}
QUARANTINE_TABLE = "silver.transactions_quarantine"


def silver_table(source: str, root: str) -> str:
    """Name of the stored silver table of one landed source under `root`."""
    return source_table(SILVER_TABLES[source], root)


def _watch_lists(spark: SparkSession, root: str):
    return tables.read(spark, root, "watch_banks"), tables.read(spark, root, "watch_accounts")


def silver_transaction_parts(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    raw = tables.newest_snapshot(tables.read(spark, root, "payments"))
    return pay.clean_transactions(raw, *_watch_lists(spark, root))


def silver_transaction_rows(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned, flagged, relabelled and deduplicated payments of the newest snapshot."""
    return silver_transaction_parts(spark, root)[0]


def reused_silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver payments without their lineage stamps, stored once in the checkpoint folder, for plans that read them several times."""
    return store_rows(silver_transaction_rows(spark, root).select(*pay.RAW_PAYMENT_COLUMNS, "is_cross_currency", "is_high_value_wire", "risk_flag"))


def silver_account_rows(spark: SparkSession, root: str) -> DataFrame:
    return acc.clean_accounts(tables.newest_snapshot(tables.read(spark, root, "bank_accounts")))


def silver_price_rows(spark: SparkSession, root: str) -> DataFrame:
    return px.clean_prices(tables.newest_snapshot(tables.read(spark, root, "price_bars")))


def silver_balance_rows(spark: SparkSession, root: str) -> DataFrame:
    return bal.clean_balance_transactions(tables.read(spark, root, "balance_transfers"))


def build_silver_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Clean the newest payments snapshot, gate it, store it and export it.

    Rows failing the time or label check go to the quarantine table.  The new
    version of the table is written once and gated before the table points to
    it: if a row breaks amount > 0, a non-NULL time or a 0/1 label, the job
    fails and the former table stays.
    """
    silver, quarantine = silver_transaction_parts(spark, root)

    def gate(rows: DataFrame) -> None:
        dq.run_checks(rows, dq.SILVER_PAYMENT_GATE, on_fail="raise", suite="silver_transactions")
        log.info("silver payments label audit: %s", pay.label_audit(rows).first().asDict())

    stored = replace_table(silver, silver_table("payments", root), check=gate)
    replace_table(quarantine, source_table(QUARANTINE_TABLE, root))
    load_date = stored.select(F.max("load_date")).first()[0]
    if load_date is not None:
        export_snapshot(stored, f"{source_dir(spark, root)}/silver_transactions", load_date)
    return stored


def build_silver_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Clean the newest account snapshot, report its checks and store it."""
    raw = tables.newest_snapshot(tables.read(spark, root, "bank_accounts"))

    def report(rows: DataFrame) -> None:
        dq.run_checks(rows, dq.SILVER_ACCOUNT_CHECKS, on_fail="warn", suite="silver_accounts")
        for row in acc.account_profile(raw, rows).collect():
            log.info("accounts profile: %s", row.asDict())

    return replace_table(acc.clean_accounts(raw), silver_table("bank_accounts", root), check=report)


def build_silver_prices(spark: SparkSession, root: str) -> DataFrame:
    """Clean the newest price snapshot, report its checks and store it."""

    def report(rows: DataFrame) -> None:
        dq.run_checks(rows, dq.SILVER_PRICE_CHECKS, on_fail="warn", suite="silver_prices")
        for row in rows.select("ticker").distinct().orderBy("ticker").toLocalIterator():
            log.info("silver prices ticker: %s", row.ticker)

    return replace_table(silver_price_rows(spark, root), silver_table("price_bars", root), check=report)


def build_silver_balance(spark: SparkSession, root: str) -> DataFrame:
    return replace_table(silver_balance_rows(spark, root), silver_table("balance_transfers", root))


def dedupe_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Raw payments of the newest snapshot collapsed to one row per payment key."""
    raw = tables.newest_snapshot(tables.read(spark, root, "payments"))
    cols = pay.RAW_PAYMENT_COLUMNS
    return pay.dedupe_payments(raw.select(*cols), copies_col="copies").select(
        *cols, F.col("copies").cast("long")
    )


def augment_wire_labels(spark: SparkSession, root: str) -> DataFrame:
    """Relabelling signals on every positive payment of the newest snapshot."""
    raw = tables.newest_snapshot(tables.read(spark, root, "payments"))
    rows = pay.drop_nonpositive(raw).withColumn("is_laundering_before", F.col("is_laundering"))
    out = pay.augment_wire_labels(rows, *_watch_lists(spark, root), keep_signals=True)
    return out.select(
        "timestamp", "from_bank", "account", "to_bank", "account_1", "amount_paid", "payment_format",
        "is_laundering_before", F.col("signal_count").cast("int"), F.col("is_laundering").cast("int"),
    )


def label_audit(spark: SparkSession, root: str) -> DataFrame:
    return pay.label_audit(silver_transaction_rows(spark, root))


def account_profile(spark: SparkSession, root: str) -> DataFrame:
    raw = tables.newest_snapshot(tables.read(spark, root, "bank_accounts"))
    return acc.account_profile(raw, acc.clean_accounts(raw))


# --- reference SQL (DuckDB dialect) over the landed tables --------------------
# These restate the silver rules as plain SQL; tests compare the Spark jobs with
# them.  Each is a WITH-clause fragment that later SQL builds on.

SILVER_PAYMENTS_CTE = """
pay_newest AS (
  SELECT * FROM payments WHERE load_date = (SELECT max(load_date) FROM payments)
), pay_parsed AS (
  SELECT * REPLACE (
      CASE WHEN regexp_full_match(timestamp, '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}')
           THEN try_strptime(timestamp, '%Y/%m/%d %H:%M') END AS timestamp,
      TRY_CAST(is_laundering AS INTEGER) AS is_laundering)
  FROM pay_newest WHERE amount_paid > 0
), pay_flagged AS (
  SELECT *,
      receiving_currency <> payment_currency AS is_cross_currency,
      payment_format = 'Wire' AND amount_paid > 100000 AS is_high_value_wire,
      (CASE WHEN from_bank IN (SELECT bank_id FROM watch_banks) THEN 1 ELSE 0 END
       + CASE WHEN amount_paid % 1000 < 1 THEN 1 ELSE 0 END
       + CASE WHEN amount_paid > 1000000 AND from_bank <> to_bank THEN 1 ELSE 0 END
       + CASE WHEN account IN (SELECT account FROM watch_accounts) THEN 1 ELSE 0 END) AS signal_count
  FROM pay_parsed
), pay_labelled AS (
  SELECT * REPLACE (
      CASE WHEN payment_format = 'Wire' AND from_bank <> to_bank AND amount_paid > 200000 AND signal_count >= 2
           THEN 1 ELSE is_laundering END AS is_laundering)
  FROM pay_flagged
), pay_relabelled AS (
  SELECT *,
      coalesce(is_cross_currency OR is_high_value_wire
               OR (payment_format IN ('Wire', 'ACH') AND amount_paid > 50000), false) AS risk_flag
  FROM pay_labelled WHERE timestamp IS NOT NULL AND is_laundering IN (0, 1)
), silver_transactions AS (
  SELECT * EXCLUDE (rn, signal_count) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY timestamp, from_bank, account, amount_paid
        ORDER BY is_laundering DESC NULLS LAST, account_1 ASC NULLS FIRST, to_bank ASC NULLS FIRST,
                 payment_format ASC NULLS FIRST, receiving_currency ASC NULLS FIRST,
                 payment_currency ASC NULLS FIRST, amount_received ASC NULLS FIRST) AS rn
    FROM pay_relabelled) WHERE rn = 1
)"""

SILVER_ACCOUNTS_CTE = """
acc_newest AS (
  SELECT * FROM bank_accounts WHERE load_date = (SELECT max(load_date) FROM bank_accounts)
), acc_encoded AS (
  SELECT * REPLACE (trim(entity_name, ' ') AS entity_name, trim(bank_name, ' ') AS bank_name),
      CASE WHEN contains(trim(entity_name, ' '), 'Corporation') THEN 0
           WHEN contains(trim(entity_name, ' '), 'Partnership') THEN 1
           WHEN contains(trim(entity_name, ' '), 'Sole Proprietorship') THEN 2 ELSE -1 END AS entity_type_encoded
  FROM acc_newest
), silver_accounts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY account_number
        ORDER BY bank_id ASC NULLS LAST, bank_name ASC NULLS FIRST, entity_id ASC NULLS FIRST,
                 entity_name ASC NULLS FIRST) AS rn
    FROM acc_encoded) WHERE rn = 1
)"""

SILVER_PRICES_CTE = """
px_newest AS (
  SELECT * REPLACE (TRY_CAST(date AS DATE) AS date)
  FROM price_bars WHERE load_date = (SELECT max(load_date) FROM price_bars)
), px_dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date
        ORDER BY ingestion_timestamp DESC NULLS LAST, close DESC NULLS LAST) AS rn
    FROM px_newest) WHERE rn = 1
), silver_prices AS (
  SELECT *,
      CASE WHEN open <> 0 THEN round((close - open) / open * 100, 4) END AS daily_return,
      coalesce(close > open, false) AS is_positive_day,
      round(high - low, 4) AS price_range,
      round(close - lag(close) OVER (PARTITION BY ticker ORDER BY date), 4) AS price_change,
      round(avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW), 4)
          AS moving_avg_7d,
      round(avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW), 4)
          AS moving_avg_30d
  FROM px_dedup
)"""

SILVER_BALANCE_CTE = """
bal_kept AS (
  SELECT *, oldbalanceOrg - amount - newbalanceOrig AS balance_gap
  FROM balance_transfers WHERE amount IS NOT NULL AND amount <> 0
), bal_flagged AS (
  SELECT *,
      type IN ('TRANSFER', 'CASH_OUT') AND round(balance_gap, 2) <> 0 AS is_balance_discrepancy,
      CAST(step % 24 AS INTEGER) AS hour_of_simulation,
      CAST(floor(step / 24) AS INTEGER) AS day_of_simulation,
      CASE type WHEN 'TRANSFER' THEN 0 WHEN 'CASH_OUT' THEN 1 WHEN 'PAYMENT' THEN 2 WHEN 'DEBIT' THEN 3
                WHEN 'CASH_IN' THEN 4 ELSE -1 END AS type_encoded,
      coalesce(type IN ('TRANSFER', 'CASH_OUT') AND amount > (SELECT avg(amount) FROM bal_kept), false) AS risk_flag,
      newbalanceOrig - oldbalanceOrg AS balance_diff
  FROM bal_kept
), silver_balance AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY step, type, amount, nameOrig, nameDest
        ORDER BY isFraud DESC NULLS LAST, oldbalanceOrg ASC NULLS FIRST, newbalanceOrig ASC NULLS FIRST,
                 oldbalanceDest ASC NULLS FIRST, newbalanceDest ASC NULLS FIRST, isFlaggedFraud ASC NULLS FIRST) AS rn
    FROM bal_flagged) WHERE rn = 1
)"""

# Half-up rounding of num * 100 / den to 4 decimals on integers (den > 0).
PCT_SQL = "CASE WHEN {den} > 0 THEN (({num}) * 2000000 + ({den})) // (2 * ({den})) / 10000.0 END"


def with_silver(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes)


DEDUPE_TRANSACTIONS_SQL = """
WITH pay_newest AS (
  SELECT * FROM payments WHERE load_date = (SELECT max(load_date) FROM payments)
)
SELECT timestamp, from_bank, account, to_bank, account_1, amount_received, receiving_currency, amount_paid,
       payment_currency, payment_format, is_laundering, copies
FROM (
  SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY timestamp, from_bank, account, amount_paid) AS copies
  FROM pay_newest
  WINDOW w AS (PARTITION BY timestamp, from_bank, account, amount_paid
               ORDER BY is_laundering DESC NULLS LAST, account_1 ASC NULLS FIRST, to_bank ASC NULLS FIRST,
                        payment_format ASC NULLS FIRST, receiving_currency ASC NULLS FIRST,
                        payment_currency ASC NULLS FIRST, amount_received ASC NULLS FIRST)
) WHERE rn = 1
"""

AUGMENT_WIRE_LABELS_SQL = """
WITH pay_newest AS (
  SELECT * FROM payments WHERE load_date = (SELECT max(load_date) FROM payments) AND amount_paid > 0
), signals AS (
  SELECT *,
      (CASE WHEN from_bank IN (SELECT bank_id FROM watch_banks) THEN 1 ELSE 0 END
       + CASE WHEN amount_paid % 1000 < 1 THEN 1 ELSE 0 END
       + CASE WHEN amount_paid > 1000000 AND from_bank <> to_bank THEN 1 ELSE 0 END
       + CASE WHEN account IN (SELECT account FROM watch_accounts) THEN 1 ELSE 0 END) AS signal_count
  FROM pay_newest
)
SELECT timestamp, from_bank, account, to_bank, account_1, amount_paid, payment_format,
       is_laundering AS is_laundering_before, signal_count,
       CASE WHEN payment_format = 'Wire' AND from_bank <> to_bank AND amount_paid > 200000 AND signal_count >= 2
            THEN 1 ELSE is_laundering END AS is_laundering
FROM signals
"""

LABEL_AUDIT_SQL = with_silver(SILVER_PAYMENTS_CTE) + """
, t AS (
  SELECT count(*) AS total_rows, coalesce(sum(is_laundering), 0) AS laundering_count,
         count_if(payment_format = 'Wire') AS wire_rows,
         coalesce(sum(CASE WHEN payment_format = 'Wire' THEN is_laundering END), 0) AS wire_laundering_count,
         count_if(coalesce(is_cross_currency, false)) AS cross_currency_count,
         count_if(coalesce(is_high_value_wire, false)) AS high_value_wire_count
  FROM silver_transactions
)
SELECT total_rows, laundering_count, """ + PCT_SQL.format(num="laundering_count", den="total_rows") + """ AS laundering_rate_pct,
       wire_rows, wire_laundering_count, """ + PCT_SQL.format(num="wire_laundering_count", den="wire_rows") + """ AS wire_laundering_rate_pct,
       cross_currency_count, high_value_wire_count
FROM t
"""

ACCOUNT_PROFILE_SQL = with_silver(SILVER_ACCOUNTS_CTE) + """
SELECT entity_type_encoded, count(*) AS accounts, count(DISTINCT bank_id) AS distinct_banks,
       (SELECT count(*) FROM acc_newest) AS raw_rows,
       (SELECT count(*) FROM acc_newest) - (SELECT count(*) FROM silver_accounts) AS duplicates_removed
FROM silver_accounts GROUP BY entity_type_encoded
"""
