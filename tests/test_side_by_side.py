"""Jobs that store tables and streams of one source run side by side, as a scheduler starts them."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from moneytrail.plans import gold, io, silver
from moneytrail.streaming import payments as streams
from tests.conftest import data_root


def widen_silver(spark, root):
    rows = silver.build_silver_transactions(spark, root)
    table, key = silver.silver_table("payments", root), ["timestamp", "from_bank", "account", "amount_paid"]
    io.add_column(spark, table, "aml_score", "DOUBLE")
    return io.merge_column(spark, table, rows.select(*key, F.lit(0.5).alias("aml_score")), key, "aml_score").where("aml_score = 0.5")


def test_builds_and_streams_of_one_source(spark):
    root = data_root("sf0.001")
    jobs = {
        "silver": silver.build_silver_transactions,
        "again": silver.build_silver_transactions,
        "widened": widen_silver,
        "marts": io.build_gold_marts,
        "clean": streams.stream_clean_payments,
        "summary": streams.stream_daily_summary,
        "queue": streams.stream_investigation_queue,
        "alerts": streams.stream_score_payments,
    }
    with ThreadPoolExecutor(len(jobs)) as pool:
        started = {name: pool.submit(lambda job: job(spark, root).count(), job) for name, job in jobs.items()}
        counts = {name: job.result() for name, job in started.items()}
    n_payments = silver.silver_transaction_rows(spark, root).count()
    assert counts["silver"] == counts["again"] == counts["widened"] == counts["clean"] == n_payments
    assert counts["marts"] == len(gold.GOLD_MART_NAMES)
    assert counts["summary"] == gold.daily_transaction_summary(spark, root).count()
    assert counts["queue"] == gold.investigation_queue(spark, root).count()
    assert counts["alerts"] > 0
