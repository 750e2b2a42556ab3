"""Sinks round-trip exactly; quality suites pass on clean rows and fail on planted defects."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from moneytrail.operators import quality as dq
from moneytrail.operators.sinks import ALERT_CSV_SCHEMA, export_alerts_csv
from moneytrail.sources import landing


def test_alert_csv_round_trip_with_awkward_text(spark):
    # Made-up alert rows for the test; the text fields carry commas, quotes and line breaks.
    t = dt.datetime(2022, 9, 1, 10, 5)
    rows = [
        (t, 1, "8000E1230", 10.5, 2, "Wire", 'Corp, "Quoted" #1', "Bank\nTwo", 99.5, 1, 0, "MEDIUM", "Top 20% — Critical"),
        (t, 3, "800012345", 1.0, None, "ACH", None, "", 0.0, 0, 1, "MEDIUM", "Bottom 20% — Low"),
    ]
    df = spark.createDataFrame(rows, ALERT_CSV_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="moneytrail-csv-"), "alerts")
    back = export_alerts_csv(df, path)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    again = export_alerts_csv(df.limit(1), path)
    assert again.count() == 1


def test_landing_is_idempotent(spark):
    base = tempfile.mkdtemp(prefix="moneytrail-land-")
    df = spark.createDataFrame([("2022/09/01 00:10", 1, "800012345")], "timestamp string, from_bank int, account string")
    roots = [os.path.join(base, "a"), os.path.join(base, "b")]
    first = landing.land_raw(df, roots, "2022-10-01", "feed", "v1.0").collect()
    second = landing.land_raw(df.union(df), roots, "2022-10-01", "feed", "v1.0").collect()
    assert len(first) == len(second) == 1
    assert first[0]["account"] == "800012345" and first[0]["load_date"] == dt.date(2022, 10, 1)


def test_price_suite_catches_planted_defects(spark):
    good = [("AAA", dt.date(2022, 6, d), 10.0, 11.0, 9.0, 10.5, 10.2, 1.0, dt.datetime(2022, 10, 1)) for d in range(1, 6)]
    schema = "ticker string, date date, open double, high double, low double, close double, moving_avg_7d double, daily_return double, silver_processed_at timestamp"
    clean = spark.createDataFrame(good, schema)
    res = {r["check_name"]: r["passed"] for r in dq.run_checks(clean, dq.price_suite(expected_rows=5, expected_tickers=1)).collect()}
    assert all(res.values()), res
    bad = clean.union(spark.createDataFrame([("AAA", dt.date(2022, 6, 1), 10.0, 8.0, 9.0, None, None, 60.0, None)], schema))
    res = {r["check_name"]: r["passed"] for r in dq.run_checks(bad, dq.price_suite(expected_rows=5, expected_tickers=1)).collect()}
    for name in ["exact_stock_record_count", "no_null_close_prices", "no_duplicate_ticker_dates", "high_above_low",
                 "moving_avg_7d_populated", "daily_return_upper_bound", "processing_timestamp_exists"]:
        assert res[name] is False, name


def test_gate_raises(spark):
    df = spark.createDataFrame([(None, 0.0, 2)], "timestamp timestamp_ntz, amount_paid double, is_laundering int")
    try:
        dq.run_checks(df, dq.SILVER_PAYMENT_GATE, on_fail="raise")
    except dq.QualityGateError:
        return
    raise AssertionError("gate did not raise")
