"""Screening of payments against watch lists."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def account_key(account: str | Column) -> Column:
    """An account number as hand-keyed entries can be compared: A to Z in upper case, no spaces around it."""
    return F.translate(F.trim(account), string.ascii_lowercase, string.ascii_uppercase)


def screen_watch_lists(txns: DataFrame, watch_banks: DataFrame, watch_accounts: DataFrame) -> DataFrame:
    """One row per payment, party and list that names the party, with the earliest entry.

    The four parties of a payment are screened in one pass.  The lists are
    reduced to one entry per party and list first, so repeated entries
    never multiply payments.
    """
    entries = watch_accounts.select(F.lit("account").alias("kind"), account_key("account").alias("key"), "list_name", "listed_on").union(
        watch_banks.select(F.lit("bank"), F.col("bank_id").cast("string"), "list_name", "listed_on")
    )
    listed = entries.groupBy("kind", "key", "list_name").agg(F.min("listed_on").alias("listed_on"))

    def party(name: str, kind: str, column: str) -> Column:
        held = F.col(column).cast("string")
        return F.struct(F.lit(name).alias("party"), F.lit(kind).alias("kind"), held.alias("party_id"), (account_key(held) if kind == "account" else held).alias("key"))

    parties = F.array(
        party("sender account", "account", "account"),
        party("receiver account", "account", "account_1"),
        party("sender bank", "bank", "from_bank"),
        party("receiver bank", "bank", "to_bank"),
    )
    rows = txns.select(F.col("timestamp").alias("txn_time"), "from_bank", F.col("account").alias("account_id"), F.col("amount_paid").alias("amount"), F.inline(parties))
    return rows.join(listed, ["kind", "key"]).select("txn_time", "from_bank", "account_id", "amount", "party", "party_id", "list_name", "listed_on")
