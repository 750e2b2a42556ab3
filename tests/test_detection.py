"""Rules, tiers, pages and digests of alerts on built rows, and both detection jobs on landed tables."""

import datetime as dt
import random

from pyspark.sql import functions as F

from moneytrail.operators import alerts, quality, scoring
from moneytrail.plans import detection, investigation, io
from moneytrail.sources import landing
from moneytrail.sources.catalog import export_snapshot
from tests.conftest import data_root


def test_rules_and_tiers(spark):
    rows = [(1, 1, 0, 100_000.0, 0.0), (2, 1, 0, 100_000.5, 0.0), (3, 0, 1, 90_000.0, 0.5), (4, 0, 1, 10.0, 0.6), (5, 0, 0, 10.0, None)]
    found = scoring.payment_rules(spark.createDataFrame(rows, "id int, is_wire int, is_cross_currency int, amount double, bank_pair_launder_rate double"))
    # The mean amount is 58,004.1.
    assert {r.id: (r.rule1_flag, r.rule2_flag, r.rule3_flag, r.rule_flag) for r in found.collect()} == {1: (0, 0, 0, 0), 2: (1, 0, 0, 1), 3: (0, 1, 0, 1), 4: (0, 0, 1, 1), 5: (0, 0, 0, 0)}
    flags = spark.createDataFrame([(m, r) for m in (0, 1) for r in (0, 1)], "ml_flag int, rule_flag int")
    assert {tuple(r) for r in flags.withColumn("tier", scoring.tier_expr()).collect()} == {(0, 0, "LOW"), (0, 1, "MEDIUM"), (1, 0, "MEDIUM"), (1, 1, "HIGH")}


def test_every_page_of_a_search_continues_the_one_before(spark):
    draw, start = random.Random(8), dt.datetime(2022, 9, 1)
    # Half of the made-up alerts share one score, so pages also break inside a tie.
    rows = [(start + dt.timedelta(minutes=draw.randrange(50)), draw.randrange(3), f"A{i}", float(i), "Owner", "Bank", "Euro", "HIGH", 50.0 if i % 2 else float(draw.randrange(100))) for i in range(230)]
    schema = "txn_time timestamp_ntz, from_bank int, account_id string, amount double, entity_name string, bank_name string, receiving_currency string, confidence_tier string, anomaly_score double"
    found = spark.createDataFrame(rows, schema)
    order = sorted(rows, key=lambda r: (-r[8], start - r[0], r[2], r[1], r[3]))
    for page in (1, 2, 5, 10, 99):
        at = (min(page, 10) - 1) * 25
        got = [(r.position, r.account_id) for r in alerts.search_alerts(found, text="owner", page=page).collect()]
        assert sorted(got) == [(at + i + 1, r[2]) for i, r in enumerate(order[at : at + 25])]


def test_detection_of_payments_and_transfers(spark):
    root = data_root("sf0.001")
    for found in (detection.detect_aml_alerts(spark, root), detection.detect_balance_alerts(spark, root)):
        rows = found.collect()
        assert rows and {r.confidence_tier for r in rows} <= {"HIGH", "MEDIUM"}
        assert all((r.confidence_tier == "HIGH") == (r.ml_flag == 1 and r.rule_flag == 1) for r in rows)
        assert all(0 <= r.anomaly_score <= 100 for r in rows)


def test_dossiers_bundle_the_reports_of_an_account(spark):
    root = data_root("sf0.001")
    dossiers = {r.account_id: r for r in investigation.account_dossier(spark, root).collect()}
    activity = {r.account_id: r for r in investigation.account_activity(spark, root).collect()}
    assert set(activity) <= set(dossiers)
    assert all(tuple(dossiers[a].activity)[-3:] == tuple(r)[-3:] for a, r in activity.items())
    assert len({str(r.peers) for r in dossiers.values()}) == 1


def test_raw_payments_with_a_repeated_header(spark, scratch_dir):
    # Made-up lines of a raw payment file; its header names two columns Account.
    lines = ["Timestamp,From Bank,Account,To Bank,Account,Amount Received,Receiving Currency,Amount Paid,Payment Currency,Payment Format,Is Laundering"]
    lines += ["2022/09/01 00:20,10,8000E1230,11,800012345,5.5,Euro,6.5,US Dollar, wire ,0", "n/a,1,A,2,B,,,0.0,,ACH,"]
    path = f"{scratch_dir}/payments.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines))
    rows = [tuple(r) for r in landing.read_raw_csv(spark, path).collect()]
    assert rows == [("2022/09/01 00:20", 10, "8000E1230", 11, "800012345", 5.5, "Euro", 6.5, "US Dollar", " wire ", 0), ("n/a", 1, "A", 2, "B", None, None, 0.0, None, "ACH", None)]


def test_the_newest_export_is_published(spark, scratch_dir):
    root = f"{scratch_dir}/exports"
    for n, date in ((3, "2022-09-30"), (5, "2022-10-01")):
        export_snapshot(spark.range(n), root, date)
    assert tuple(io.publish_snapshot(spark, root, "scratch.published").first()) == ("scratch.published", dt.date(2022, 10, 1), 5)
    assert spark.table("scratch.published").count() == 5


def test_checks_take_any_aggregate(spark):
    checks = [quality.metric("mean", lambda: F.avg("id"), lambda m: m < 3), quality.metric("spread", lambda: F.max("id") - F.min("id"), lambda m: m == 9)]
    assert {r.check_name: (r.metric_value, r.passed) for r in quality.check_results(spark.range(10), checks).collect()} == {"mean": (4.5, False), "spread": (9.0, True)}
