"""Detector features, scores, drift monitors and landing helpers on small built rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from moneytrail.operators import features, payments, quality, scoring
from moneytrail.sources import catalog, landing


def test_enrichment_fills_in_defaults(spark):
    indicators = spark.createDataFrame(
        [("A", 1, 2, "Wire", None, "Euro", "Euro", True, None, 1, None), ("Z", 5, 6, "ACH", 3.0, "Euro", "Yen", None, True, None, None)],
        "account_id string, from_bank int, to_bank int, payment_format string, amount double, receiving_currency string, payment_currency string, "
        "is_cross_currency boolean, is_high_value_wire boolean, is_fraud int, txn_time timestamp_ntz",
    )
    corridors = spark.createDataFrame([(1, 2, 4.5, 9)], "from_bank int, to_bank int, laundering_rate_pct double, laundering_count long")
    queue = spark.createDataFrame(
        [("A", 80, 3, 2, 1, None, "North")],
        "account_id string, priority_score int, indicator_count long, cross_currency_count long, high_value_wire_count long, entity_name string, bank_name string",
    )
    a, z = sorted(features.enrich_for_scoring(indicators, corridors, queue).collect(), key=lambda r: r.account_id)
    assert (a.amount, a.is_cross_currency, a.is_high_value_wire, a.is_fraud) == (0.0, 1, 0, 1)
    assert (a.bank_pair_launder_rate, a.bank_pair_launder_count, a.priority_score, a.entity_name, a.bank_name) == (4.5, 9, 80, "Unknown", "North")
    assert (z.bank_pair_launder_rate, z.bank_pair_launder_count, z.priority_score, z.indicator_count, z.cross_currency_count, z.bank_name) == (0.0, 0, 0, 0, None, "Unknown")


def test_payment_and_balance_features(spark):
    paid = spark.createDataFrame([(" wire", 9.0, 1), ("ACH", 4.0, 1), (None, 0.0, 0)], "payment_format string, amount double, is_cross_currency int")
    got = [(r.is_wire, r.is_ach, r.log_amount, r.amount_x_cross_ccy, r.amount_x_wire) for r in features.payment_features(paid).collect()]
    assert got == [(1, 0, pytest.approx(math.log(10)), 9.0, 9.0), (0, 1, pytest.approx(math.log(5)), 4.0, 0.0), (0, 0, 0.0, 0.0, 0.0)]
    moved = spark.createDataFrame([("TRANSFER", 0.5, 3.0, 10.0, 4.0), ("CASH_OUT", 4.0, 2.0, 0.0, 4.0)], "type string, amount double, balance_gap double, oldbalanceDest double, newbalanceDest double")
    assert [(r.gap_ratio, r.dest_drain, r.is_transfer) for r in features.balance_features(moved).collect()] == [(3.0, -6.0, 1), (0.5, 4.0, 0)]
    assert features.balance_features(moved, "CASH_OUT").count() == 1


def test_standardized_columns_have_mean_zero_and_deviation_one(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0), (None, 5.0)], "x double, same double")
    assert [(r.x_z, r.same_z) for r in features.standardize(df, ["x", "same"]).collect()] == [(-1.0, 0.0), (1.0, 0.0), (0.0, 0.0)]


def test_quantile_vote_needs_two_columns_at_the_upper_quartile(spark):
    df = spark.createDataFrame([(float(i), float(-i), float(i if i != 3 else 0)) for i in range(5)], "amount double, balance_gap double, gap_ratio double")
    # Upper quartiles: 3, -1 and 2; the rows' votes: 1, 1, 1, 1, 2.
    assert [r.rule_flag for r in scoring.quantile_vote(df).orderBy("amount").collect()] == [0, 0, 0, 0, 1]


def test_equal_scores_share_a_band(spark):
    df = spark.createDataFrame([(float(s),) for s in (0, 25, 50, 75, 100, 100)], "anomaly_score double")
    bands = [r.score_band for r in scoring.score_bands(df).orderBy("anomaly_score").collect()]
    names = [name for _, name in scoring.BANDS]
    assert bands == [scoring.BOTTOM_BAND, names[3], names[2], names[1], names[0], names[0]]


def test_unusual_days_stand_out_from_those_before(spark):
    daily = spark.createDataFrame([(day, n) for day, n in enumerate([10, 12, 10, 12, 100, 12])], "transaction_date int, total_transactions long")
    got = quality.volume_anomalies(daily).orderBy("transaction_date").collect()
    assert [r.is_anomaly for r in got] == [False, False, False, False, True, False]
    assert (got[0].baseline_mean, got[1].z_score, got[4].baseline_mean) == (None, None, 11.0)


def test_column_drift_is_judged_for_each_metric(spark):
    values = [(day, v) for day, top in enumerate([5.0, 6.0, 5.0, 90.0]) for v in (1.0, top, None)]
    drift = quality.column_anomalies(spark.createDataFrame(values, "day int, amount double"), "amount", F.col("day"))
    assert {(r.period, r.metric) for r in drift.where("is_anomaly").collect()} == {(3, "mean"), (3, "max")}
    assert {r.value for r in drift.where("metric = 'null_count'").collect()} == {1.0}


def test_valid_values_ignore_nulls(spark):
    df = spark.createDataFrame([("a",), (None,), ("x",)], "kind string")
    got = quality.check_results(df, [quality.valid_values("few", "kind", ["a"]), quality.valid_values("all", "kind", ["a", "x"])]).collect()
    assert [tuple(r) for r in got] == [("few", 1.0, False), ("all", 0.0, True)]


def test_profile_lists_columns_in_order(spark):
    got = quality.profile_table(spark.createDataFrame([(1, "x"), (2, None)], "b int, a string")).collect()
    assert [tuple(r) for r in got] == [(1, "b", "int", 2), (2, "a", "string", 2)]


def test_column_names_and_lineage(spark):
    df = spark.createDataFrame([(1, 2, "old")], "`From Bank` int, `Account.1` int, pipeline_version string")
    named = payments.normalize_columns(df)
    assert named.columns == ["from_bank", "account_1", "pipeline_version"]
    (row,) = payments.stamp_lineage(named, "v9").collect()
    assert row.pipeline_version == "v9" and row.silver_processed_at is not None


def test_feeds_are_stacked_under_their_tickers(spark):
    feed = spark.range(2).select(*[F.lit(1.0).alias(c) for c in landing.PRICE_FEED_COLUMNS])
    stacked = landing.combine_price_feeds({"AAA": feed, "BBB": feed.limit(1), "CCC": feed.where("false")}, "test")
    assert {r.ticker: r["count"] for r in stacked.groupBy("ticker").count().collect()} == {"AAA": 2, "BBB": 1}
    with pytest.raises(landing.EmptyFeedsError):
        landing.combine_price_feeds({}, "test")


def test_stored_feeds_are_landed_in_one_scan(spark, scratch_dir):
    folder, root = f"{scratch_dir}/feeds", f"{scratch_dir}/landed_feeds"
    # Tickers and bars are made up for the test.
    bars = spark.createDataFrame([("007", "2022-09-01"), ("AAA", "2022-09-01"), ("AAA", "2022-09-01"), ("AAA", None)], "ticker string, date string")
    bars = bars.select("ticker", "date", *[F.lit(1).cast("long" if c == "volume" else "double").alias(c) for c in landing.PRICE_FEED_COLUMNS[1:]])
    bars.write.partitionBy("ticker").parquet(folder)
    bars.limit(0).drop("ticker").write.parquet(f"{folder}/ticker=EMPTY")
    feeds = landing.read_price_feeds(spark, folder)
    assert feeds._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
    landed = landing.land_price_feeds(feeds, root, "2022-10-01", "test")
    assert sorted(map(str, landed.select("ticker", "date").collect())) == sorted(map(str, bars.select("ticker", "date").collect()))
    with pytest.raises(landing.EmptyFeedsError):
        landing.land_price_feeds(feeds.where("false"), f"{root}_empty", "2022-10-01", "test")


def test_a_new_export_leaves_the_files_of_earlier_ones(spark, scratch_dir):
    root = f"{scratch_dir}/snapshots"
    catalog.export_snapshot(spark.range(5), root, "2022-10-01")
    reading = spark.read.parquet(catalog.newest_export(spark, root)[0])
    catalog.export_snapshot(spark.range(4), root, "2022-10-01")
    catalog.export_snapshot(spark.range(3), root, "2022-09-30")
    path, date = catalog.newest_export(spark, root)
    assert date == "2022-10-01" and spark.read.parquet(path).count() == 4
    assert reading.count() == 5


def test_a_replaced_table_keeps_its_readers_and_a_failed_check_keeps_the_table(spark):
    first = catalog.replace_table(spark.range(5), "scratch.versions")
    named = spark.table("scratch.versions")
    catalog.replace_table(spark.range(3), "scratch.versions")
    assert (first.count(), named.count(), spark.table("scratch.versions").count()) == (5, 5, 3)

    def refuse(rows):
        raise ValueError(rows.count())

    with pytest.raises(ValueError):
        catalog.replace_table(spark.range(9), "scratch.versions", check=refuse)
    assert spark.table("scratch.versions").count() == 3
    catalog.replace_table(spark.range(2).withColumn("more", F.lit("x")), "scratch.versions")
    catalog.append_table(spark.range(1).withColumn("more", F.lit("y")), "scratch.versions")
    spark.sql("DROP TABLE scratch.versions")
    assert catalog.table_exists(spark, "scratch.versions") and spark.table("scratch.versions").count() == 3
