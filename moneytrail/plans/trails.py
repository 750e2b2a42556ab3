"""Trail, network and splitting jobs over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moneytrail import tables
from moneytrail.operators import screening, trails
from moneytrail.plans.silver import SILVER_PAYMENTS_CTE, silver_account_rows, silver_transaction_rows, with_silver


def trace_laundered_funds(spark: SparkSession, root: str) -> DataFrame:
    """Payments that may carry laundered money onward, and how many steps they are away from it."""
    return trails.trace_laundered_funds(silver_transaction_rows(spark, root))


def laundering_networks(spark: SparkSession, root: str) -> DataFrame:
    """Accounts to investigate together, as laundering payments or a shared owner connect them."""
    return trails.laundering_networks(silver_transaction_rows(spark, root), silver_account_rows(spark, root))


def structuring_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Senders that split money into several payments below the reporting threshold."""
    return trails.structuring_accounts(silver_transaction_rows(spark, root))


def round_trips(spark: SparkSession, root: str) -> DataFrame:
    """Money that leaves an owner and comes back through one outside account."""
    return trails.round_trips(silver_transaction_rows(spark, root), silver_account_rows(spark, root))


def screen_watch_lists(spark: SparkSession, root: str) -> DataFrame:
    """Parties of payments that stand on a watch list, hand-keyed entries included."""
    lists = (tables.read(spark, root, name) for name in ("watch_banks", "watch_accounts"))
    return screening.screen_watch_lists(silver_transaction_rows(spark, root), *lists)


SCREEN_WATCH_LISTS_SQL = with_silver(SILVER_PAYMENTS_CTE) + """
, parties AS (
  SELECT timestamp, from_bank AS sender_bank, account AS sender, amount_paid,
         unnest(['sender account', 'receiver account', 'sender bank', 'receiver bank']) AS party,
         unnest([account, account_1, from_bank::VARCHAR, to_bank::VARCHAR]) AS party_id
  FROM silver_transactions
)
SELECT timestamp AS txn_time, sender_bank AS from_bank, sender AS account_id, amount_paid AS amount, party, party_id, list_name,
       min(listed_on) AS listed_on
FROM parties JOIN watch_accounts ON ends_with(party, 'account') AND upper(trim(party_id, ' ')) = upper(trim(account, ' '))
GROUP BY ALL
UNION ALL
SELECT timestamp, sender_bank, sender, amount_paid, party, party_id, list_name, min(listed_on)
FROM parties JOIN watch_banks ON ends_with(party, 'bank') AND party_id = bank_id::VARCHAR
GROUP BY ALL
"""
