"""Values that must come through unchanged: rates of large groups, payment minutes, fine amounts, outer spaces."""

import os

from pyspark.sql import functions as F

from moneytrail.functions.exprs import exact_pct, money_sum, parse_payment_minute
from moneytrail.operators.sinks import ALERT_CSV_SCHEMA, export_alerts_csv


def test_rate_of_a_large_group_is_rounded_once(spark):
    row = spark.range(1).select(exact_pct(F.lit(1_500_002), F.lit(3_000_001)), exact_pct(F.lit(1), F.lit(3)), exact_pct(F.lit(1), F.lit(0))).first()
    assert tuple(row) == (50.0, 33.3333, None)


def test_minute_with_a_line_break_is_no_minute(spark):
    rows = spark.createDataFrame([("2022/09/01 10:00",), ("2022/09/01 10:00\n",)], "t string")
    assert [r[0] is None for r in rows.select(parse_payment_minute("t")).collect()] == [False, True]


def test_sum_keeps_amounts_finer_than_a_cent(spark):
    rows = spark.createDataFrame([(0.001,), (0.002,), (5.0,)], "a double")
    assert rows.agg(money_sum("a")).first()[0] == 5.003


def test_csv_keeps_outer_spaces(spark, scratch_dir):
    values = {"payment_format": " ACH", "bank_name": "Bank  "}
    columns = [F.lit(values.get(name)).cast(kind).alias(name) for name, kind in (c.strip().split(" ") for c in ALERT_CSV_SCHEMA.split(","))]
    back = export_alerts_csv(spark.range(1).select(*columns), os.path.join(scratch_dir, "spaced")).first()
    assert (back.payment_format, back.bank_name) == (" ACH", "Bank  ")
