"""Portfolio reports and price columns on small built rows."""

import datetime as dt

from pytest import approx

from moneytrail.operators import prices

RATES = "payment_format string, total_transactions long, fraud_count long, fraud_rate_pct double"
CORRIDORS = (
    "from_bank int, to_bank int, from_bank_name string, to_bank_name string, transaction_count long, total_volume_usd double, laundering_count long, "
    "laundering_rate_pct double, cross_currency_count long"
)


def rows(df, *columns):
    return [tuple(r[c] for c in columns or df.columns) for r in df.collect()]


def rates(spark):
    return spark.createDataFrame([("ACH", 1000, 20, 2.0), ("Wire", 5000, 5, 0.1), ("Cash", 10, 0, 0.0), ("Barter", 990, 20, 2.0202)], RATES)


def high_risk(spark):
    return spark.createDataFrame(
        [("A", 9, 4, 10.0), ("B", 9, 4, 30.0), ("C", 9, 7, 1.0), ("D", 9, 2, 99.0)],
        "account_id string, total_transactions long, indicator_count long, total_amount_transacted double",
    )


def test_price_change_and_averages_stay_within_a_ticker(spark):
    bars = spark.createDataFrame([("A", dt.date(2022, 9, d), float(d * d)) for d in range(1, 10)] + [("B", dt.date(2022, 9, 5), 3.0)], "ticker string, date date, close double")
    got = {(t, d.day): (change, week) for t, d, change, week in rows(prices.price_moving_averages(prices.price_change(bars)), "ticker", "date", "price_change", "moving_avg_7d")}
    assert got["A", 1] == (None, 1.0) and got["B", 5] == (None, 3.0)
    assert got["A", 9] == (17.0, round(sum(d * d for d in range(3, 10)) / 7, 4))
