"""Contamination settings, stored findings and run drift on small built rows."""

import datetime as dt
import random
import statistics

import numpy as np

from moneytrail.operators import findings, quality, scoring
from moneytrail.sources.catalog import read_partitions


def test_sweep_equals_one_calibration_per_setting(spark):
    draw = random.Random(2)
    rows = [(float(draw.randrange(400)), int(draw.random() < 0.1), int(draw.random() < 0.05)) for _ in range(1500)]
    tiered = spark.createDataFrame(rows, "raw_score double, rule_flag int, is_fraud int")
    settings = [i / 1000 for i in range(5, 101)]
    found = scoring.contamination_sweep(tiered, settings).collect()
    assert [float(r.contamination) for r in found] == settings
    scores = np.array([r[0] for r in rows])
    for r, setting in zip(found, settings, strict=True):
        cut = np.quantile(scores, 1 - setting)
        assert abs(r.score_cut - cut) < 1e-9
        above = [(s > r.score_cut, rule == 1, fraud == 1) for s, rule, fraud in rows]
        alerts = [x for x in above if x[0] or x[1]]
        hits = sum(x[2] for x in alerts)
        assert r.ml_count == sum(x[0] for x in above)
        assert (r.high_count, r.high_count + r.medium_count) == (sum(x[0] and x[1] for x in above), len(alerts))
        assert (r.confirmed_high, r.confirmed_alerts) == (sum(all(x) for x in above), hits)
        assert (r.precision_pct, r.recall_pct) == (hits * 100 / len(alerts), hits * 100 / sum(x[2] for x in above))
    none = scoring.contamination_sweep(tiered.limit(0), [0.01]).first()
    assert (none.score_cut, none.ml_count, none.precision_pct, none.recall_pct) == (None, 0, None, None)


def test_a_run_replaces_only_its_own_findings(spark, scratch_dir):
    time = dt.datetime(2022, 9, 1, 10)
    schema = "account_id string, txn_time timestamp_ntz, from_bank int, payment_format string, amount double, anomaly_score double, confidence_tier string, is_fraud int"
    alerts = spark.createDataFrame([("A", time, 1, " wire", 5.0, 90.0, "HIGH", 1), ("B", time + dt.timedelta(days=1), 1, "ACH", 6.0, 80.0, "MEDIUM", 0)], schema)
    days = spark.createDataFrame([(time.date(), True)], "transaction_date date, is_market_stress_day boolean")
    found, folder = findings.risk_findings(alerts, days), f"{scratch_dir}/findings"
    first = findings.record_findings(found, folder, dt.date(2022, 9, 30))
    assert {(r.run_date, r.account_id, r.transaction_type, r.risk_level, r.market_stress_day) for r in first.collect()} == {
        (dt.date(2022, 9, 30), "A", " wire", "HIGH", True),
        (dt.date(2022, 9, 30), "B", "ACH", "MEDIUM", None),
    }
    for _ in range(2):
        assert findings.record_findings(found.where("amount < 6"), folder, dt.date(2022, 10, 1)).count() == 1
    assert first.count() == 2
    stored = read_partitions(spark, folder, "run_date").groupBy("run_date").count().collect()
    assert {str(r.run_date): r["count"] for r in stored} == {"2022-09-30": 2, "2022-10-01": 1}
    assert read_partitions(spark, f"{scratch_dir}/nothing", "run_date") is None


def test_bad_runs_stand_out_and_reruns_do_not(spark):
    draw, rows = random.Random(6), []
    nights = [dt.date(2022, 7, 1) + dt.timedelta(days=d) for d in range(40) if d % 9]
    usual = {f"A{i}": draw.randrange(70, 101) for i in range(200)}
    for n, night in enumerate(nights):
        members = list(usual)[: 100 + 2 * n]
        if n == 20:
            members = members[:40]
        for i, account in enumerate(members):
            score = usual[account] - 6 if n == 12 else None if n == 28 and i % 5 == 0 else usual[account]
            rows += [(night, account, score)] * (2 if n == 16 else 1)
    found = quality.run_drift(spark.createDataFrame(rows, "run_date date, account_id string, priority_score int"), "priority_score", "run_date", "account_id").collect()
    assert {(nights.index(r.run_date), r.metric) for r in found if r.is_anomaly} == {(12, "mean"), (12, "min"), (12, "max"), (20, "accounts"), (28, "null_share")}
    night = next(r for r in found if r.metric == "accounts" and r.run_date == nights[10])
    assert night.value == 120 and night.usual_value == statistics.median(100 + 2 * n for n in range(10))
