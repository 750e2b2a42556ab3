"""Silver payments from a few built rows with expected results."""

import datetime as dt

from moneytrail.operators import payments as pay

RAW = "timestamp string, from_bank int, account string, to_bank int, account_1 string, amount_received double, receiving_currency string, amount_paid double, payment_currency string, payment_format string, is_laundering int, ingestion_timestamp string, data_source string, pipeline_version string, load_date date"


def payment(minute, account, amount, label, form="Wire", to_bank=2, currency="US Dollar"):
    return (f"2022/09/01 {minute}", 1, account, to_bank, "R", amount, currency, amount, "US Dollar", form, label, "s", "feed", "v1.0", dt.date(2022, 10, 1))


def test_labels_are_added_before_rows_are_rejected(spark):
    rows = [
        payment("10:00", "NULL_LABEL_WIRE", 2_000_000.0, None),
        payment("10:00", "NULL_LABEL", 10.0, None),
        payment("10:00", "ODD_LABEL_WIRE", 300_000.0, 7),
        payment("99:00", "BAD_TIME", 10.0, 0),
        payment("10:00", "ZERO", 0.0, 0),
        payment("10:00", "SAME_KEY", 60_000.0, 0, "ACH"),
        payment("10:00", "SAME_KEY", 60_000.0, 1, "ACH"),
        payment("10:00", "PLAIN", 10.5, 0, "Cheque", currency="Euro"),
    ]
    banks = spark.createDataFrame([(1, "a"), (1, "b")], "bank_id int, list_name string")
    accounts = spark.createDataFrame([("OTHER", "a")], "account string, list_name string")
    silver, quarantine = pay.clean_transactions(spark.createDataFrame(rows, RAW), banks, accounts)
    found = {r.account: (r.is_laundering, r.is_cross_currency, r.is_high_value_wire, r.risk_flag) for r in silver.collect()}
    assert found == {
        "NULL_LABEL_WIRE": (1, False, True, True),
        "ODD_LABEL_WIRE": (1, False, True, True),
        "SAME_KEY": (1, False, False, True),
        "PLAIN": (0, True, False, True),
    }
    assert {r.account: r.reject_reason for r in quarantine.collect()} == {"NULL_LABEL": "invalid_label", "BAD_TIME": "unparseable_timestamp"}
