"""The streaming cleaner equals the batch silver rows when everything arrives at once."""

from moneytrail.plans import silver
from moneytrail.streaming import payments as streams
from tests.conftest import data_root


def test_stream_matches_batch_and_restarts_cleanly(spark):
    root = data_root("sf0.001")
    cols = streams.STREAM_COLUMNS
    batch = sorted(silver.silver_transaction_rows(spark, root).select(*cols).collect(), key=str)
    first = sorted(streams.stream_clean_payments(spark, root).collect(), key=str)
    assert first == batch
    again = streams.stream_clean_payments(spark, root).count()
    assert again == len(batch)


def test_streamed_daily_summary_matches_batch(spark):
    from moneytrail.plans import gold

    root = data_root("sf0.001")
    batch = sorted(gold.daily_transaction_summary(spark, root).collect(), key=str)
    assert sorted(streams.stream_daily_summary(spark, root).collect(), key=str) == batch


def test_sources_do_not_share_stored_state(spark):
    for name in ("odd", "sf0.001"):
        root = data_root(name)
        expected = silver.silver_transaction_rows(spark, root).count()
        summary = streams.stream_daily_summary(spark, root)
        assert sum(row.total_transactions for row in summary.collect()) == expected


def test_streamed_alerts_use_the_stored_model(spark, monkeypatch):
    root = data_root("sf0.001")
    first = sorted(streams.stream_score_payments(spark, root).collect(), key=str)
    assert first and {row.confidence_tier for row in first} <= {"HIGH", "MEDIUM"}
    monkeypatch.setattr(streams, "frozen_payment_model", None)
    assert sorted(streams.stream_score_payments(spark, root).collect(), key=str) == first


def test_late_rows_and_cross_batch_duplicates(spark):
    import datetime as dt
    import os
    import tempfile

    from moneytrail import tables

    root = tempfile.mkdtemp(prefix="moneytrail-stream-")
    lake = tempfile.mkdtemp(prefix="moneytrail-lake-")
    for name in ("watch_banks", "watch_accounts"):
        tables.read(spark, data_root("sf0.001"), name).write.parquet(os.path.join(root, f"{name}.parquet"))
    schema = tables.read(spark, data_root("sf0.001"), "payments").schema
    day = dt.date(2022, 10, 1)

    def row(ts, account, receiver, label):
        # Made-up payment rows for the test.
        return (ts, 1, account, 2, receiver, 10.0, "US Dollar", 10.0, "US Dollar", "ACH", label, "x", "feed", "v1.0", day)

    first = [row("2022/09/10 10:00", "A", "R1", 0), row("2022/09/20 10:00", "B", "R1", 0)]
    second = [row("2022/09/10 10:00", "A", "R0", 1), row("2022/09/20 10:00", "B", "R0", 1), row("2022/09/21 08:00", "D", "R1", 0)]
    path = os.path.join(root, "payments.parquet")
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(path)
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(path)
    previous = spark.conf.get("spark.moneytrail.lake.dir", None)
    spark.conf.set("spark.moneytrail.lake.dir", lake)
    try:
        sink = streams.run_clean_payments(spark, root, max_files_per_trigger=1)
        out = sorted((r["account"], r["account_1"], r["is_laundering"]) for r in spark.read.parquet(sink).collect())
    finally:
        if previous:
            spark.conf.set("spark.moneytrail.lake.dir", previous)
        else:
            spark.conf.unset("spark.moneytrail.lake.dir")
    # A's later copy is behind the watermark (late), B's later copy repeats an
    # emitted key, D is new.
    assert out == [("A", "R1", 0), ("B", "R1", 0), ("D", "R1", 0)]
