"""Account investigation and alert reports on small built rows."""

import datetime as dt

from pytest import approx

from moneytrail.operators import alerts as reports

T = dt.datetime(2022, 9, 5, 10, 30)
FLAGGED = (
    "account_id string, txn_time timestamp_ntz, from_bank int, to_bank int, payment_format string, amount double, payment_currency string, "
    "receiving_currency string, is_cross_currency boolean, is_high_value_wire boolean, is_fraud int"
)
CORRIDORS = "from_bank int, to_bank int, transaction_count long, total_volume_usd double, laundering_count long, laundering_rate_pct double, cross_currency_count long"
ALERTS = (
    "account_id string, txn_time timestamp_ntz, from_bank int, amount double, payment_format string, anomaly_score double, confidence_tier string, "
    "score_band string, entity_name string, bank_name string, receiving_currency string, ml_flag int, rule_flag int, rule1_flag int, rule2_flag int, "
    "rule3_flag int, is_cross_currency int, is_high_value_wire int, bank_pair_launder_rate double, is_fraud int"
)


def rows(df, *columns):
    return [tuple(r[c] for c in columns) for r in df.collect()]


def corridors(spark):
    return spark.createDataFrame([(1, 3, 600, 9.5, 12, 2.0, 4), (1, 2, 700, 8.5, 35, 5.0, 3)], CORRIDORS)


QUEUE = (
    "account_id string, entity_name string, bank_name string, indicator_count long, total_amount double, cross_currency_count long, "
    "high_value_wire_count long, priority_score int, is_laundering int, flag_multi_risk int"
)


def queue(spark):
    return spark.createDataFrame([("A", "x", "n", 3, 50.0, 1, 0, 70, 1, 1), ("B", "y", "n", 1, 90.0, 0, 0, 20, 0, 0), ("C", "z", "n", 2, 50.0, 0, 2, 10, 0, 1)], QUEUE)


def alerts(spark):
    return spark.createDataFrame(
        [
            ("A", T, 1, 100.0, "Wire", 90.0, "HIGH", "top", "Ann Ltd", "North", "Euro", 1, 1, 1, 0, 1, 1, 1, 3.0, 1),
            ("A", T, 2, 50.0, "Wire", 40.0, "MEDIUM", "mid", "Ann Ltd", "North", "Yen", 0, 1, 0, 1, 0, 1, 0, 7.0, 0),
            ("D", T, 3, 10.0, None, 60.0, "MEDIUM", "mid", "100% Anna", "South", "Euro", 1, 0, 0, 0, 0, 0, 0, 0.0, 0),
            ("E", T, 4, 10.0, "ACH", 60.0, "MEDIUM", "mid", None, None, "Euro", 1, 0, 0, 0, 0, 0, 0, 0.0, 0),
        ],
        ALERTS,
    )


def test_alert_totals(spark):
    (rules,) = reports.rule_breakdown(alerts(spark)).collect()
    assert tuple(rules) == (4, 1, 1, 1, 2, 1, 1)
    (tiers,) = reports.tier_summary(alerts(spark)).collect()
    assert tuple(tiers) == (4, 1, 3, 0, 25.0, 75.0, 0.0, 1)
    (none,) = reports.tier_summary(alerts(spark).where("false")).collect()
    assert tuple(none) == (0, 0, 0, 0, None, None, None, 0)


def test_search_returns_the_asked_page_in_score_order(spark):
    found = alerts(spark)
    assert rows(reports.search_alerts(found, page_size=3), "position", "account_id") == [(1, "A"), (2, "D"), (3, "E")]
    assert rows(reports.search_alerts(found, page=2, page_size=3), "position", "account_id", "anomaly_score") == [(4, "A", 40.0)]
    assert rows(reports.search_alerts(found, page=99, page_size=3), "position") == [(4,)]
    assert rows(reports.search_alerts(found, text="% ANN"), "position", "account_id") == [(1, "D")]
    assert rows(reports.search_alerts(found, tiers=["MEDIUM"], currencies=["Yen"], bank_names=["North"]), "position", "amount") == [(1, approx(50.0))]
    assert rows(reports.search_alerts(found, text="nobody"), "position") == []
