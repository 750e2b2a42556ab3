"""Operational jobs: the ledger refresh is idempotent, the gold build stores every mart, merges rerun cleanly."""

import datetime as dt

from pyspark.sql import functions as F

from moneytrail.plans import gold, io, silver
from tests.conftest import data_root


def test_refresh_then_rerun_changes_nothing(spark):
    root = data_root("sf0.001")
    first = {r["source"]: r for r in io.refresh_silver_if_new(spark, root).collect()}
    second = {r["source"]: r for r in io.refresh_silver_if_new(spark, root).collect()}
    assert first["payments"]["refreshed"] is True
    assert not any(r["refreshed"] for r in second.values())
    assert second["payments"]["silver_rows"] == silver.silver_transaction_rows(spark, root).count()


def test_gold_build_counts_match_marts(spark):
    root = data_root("sf0.001")
    counts = {r["mart_name"]: r["row_count"] for r in io.build_gold_marts(spark, root).collect()}
    assert set(counts) == set(gold.GOLD_MART_NAMES)
    assert counts["investigation_queue"] == gold.investigation_queue(spark, root).count()
    assert counts["daily_transaction_summary"] == gold.daily_transaction_summary(spark, root).count()
    again = {r["mart_name"]: r["row_count"] for r in io.build_gold_marts(spark, root).collect()}
    assert again == counts


def test_merge_column_updates_matches_only(spark):
    from moneytrail.sources.catalog import replace_table

    rows = [(dt.datetime(2022, 9, 1, 10, 0), 1, "A", 10.0), (dt.datetime(2022, 9, 1, 10, 0), 1, "B", 5.0), (None, 2, "C", 1.0)]
    replace_table(spark.createDataFrame(rows, "timestamp timestamp_ntz, from_bank int, account string, amount_paid double"), "scratch.scores")
    io.add_column(spark, "scratch.scores", "aml_score", "DOUBLE")
    io.add_column(spark, "scratch.scores", "aml_score", "DOUBLE")
    updates = spark.createDataFrame(
        [(dt.datetime(2022, 9, 1, 10, 0), 1, "A", 10.0, 0.9), (None, 2, "C", 1.0, 0.5), (dt.datetime(2022, 9, 2), 9, "Z", 1.0, 0.1)],
        "timestamp timestamp_ntz, from_bank int, account string, amount_paid double, aml_score double",
    )
    key = ["timestamp", "from_bank", "account", "amount_paid"]
    first = sorted(io.merge_column(spark, "scratch.scores", updates, key, "aml_score").collect(), key=str)
    second = sorted(io.merge_column(spark, "scratch.scores", updates, key, "aml_score").collect(), key=str)
    assert first == second and len(first) == 3
    scores = {r["account"]: r["aml_score"] for r in first}
    assert scores == {"A": 0.9, "B": None, "C": None}
