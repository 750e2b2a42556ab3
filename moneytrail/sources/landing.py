"""Landing raw feeds under a load date, and publishing dated snapshots.

A landed partition is a full copy of its source for one load date,
`<root>/load_date=YYYY-MM-DD/`.  Landing a date that a root already holds
writes nothing there, so reruns are harmless.  Payment CSVs are read with an
explicit positional schema: the feed repeats its `Account` header and its
account numbers can look numeric (`800012345`, `8000E1230`), so inference
would rename or corrupt them.
"""

from __future__ import annotations

from typing import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PAYMENT_CSV_SCHEMA = (
    "timestamp string, from_bank int, account string, to_bank int, account_1 string, amount_received double, "
    "receiving_currency string, amount_paid double, payment_currency string, payment_format string, "
    "is_laundering int"
)

PRICE_FEED_COLUMNS = ["date", "open", "high", "low", "close", "volume", "dividends", "stock_splits"]


class EmptyFeedsError(RuntimeError):
    pass


def read_raw_csv(spark: SparkSession, path: str, schema: str = PAYMENT_CSV_SCHEMA) -> DataFrame:
    """Header CSV read by position with the given schema; empty fields are NULL."""
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def partition_path(root: str, load_date) -> str:
    return f"{root.rstrip('/')}/load_date={load_date}"


def partition_exists(spark: SparkSession, root: str, load_date) -> bool:
    try:
        spark.read.parquet(partition_path(root, load_date)).schema
        return True
    except AnalysisException:
        return False


def landing_stamp() -> F.Column:
    return F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss.SSSSSS")


def land_raw(
    df: DataFrame,
    roots: Iterable[str],
    load_date,
    source: str,
    version: str | None = "v1.0",
) -> DataFrame:
    """Stamp `df` and write it as the `load_date` partition of every root lacking it.

    Returns the rows of that partition read back from the first root.
    """
    spark = df.sparkSession
    roots = list(roots)
    stamps = {"ingestion_timestamp": landing_stamp(), "data_source": F.lit(source)}
    if version is not None:
        stamps["pipeline_version"] = F.lit(version)
    stamped = df.withColumns(stamps)
    missing = [r for r in roots if not partition_exists(spark, r, load_date)]
    if missing:
        for root in missing:
            stamped.write.mode("overwrite").option("compression", "snappy").parquet(partition_path(root, load_date))
    return read_landed(spark, roots[0], load_date)


def read_landed(spark: SparkSession, root: str, load_date) -> DataFrame:
    return spark.read.parquet(partition_path(root, load_date)).withColumn("load_date", F.lit(load_date).cast("date"))


def combine_price_feeds(feeds: Mapping[str, DataFrame], source: str) -> DataFrame:
    """Tag each per-ticker feed with its ticker and stack them; empty feeds add nothing."""
    stacked = None
    for ticker, feed in feeds.items():
        tagged = feed.select(*PRICE_FEED_COLUMNS).withColumn("ticker", F.lit(ticker))
        stacked = tagged if stacked is None else stacked.unionByName(tagged)
    if stacked is None:
        raise EmptyFeedsError("no price feeds given")
    return stacked


def read_price_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Stack the feeds stored as `<folder>/ticker=<name>/`, each tagged with the ticker that its folder names.

    All feeds are read in one scan, so thousands of them cost no more planning than one.
    """
    fields = "date string, open double, high double, low double, close double, volume long, dividends double, stock_splits double"
    feeds = spark.read.schema(f"{fields}, ticker string").parquet(folder)
    # Spark names the folder of an empty ticker like that of a missing one.
    return feeds.withColumn("ticker", F.coalesce("ticker", F.lit("")))


def land_price_feeds(feeds: Mapping[str, DataFrame] | DataFrame, root: str, load_date, source: str) -> DataFrame:
    """Land the feeds as one partition; fail if every feed is empty.

    `feeds` maps tickers to their feeds, or holds them stacked, as `read_price_feeds` returns them.
    """
    stacked = feeds if isinstance(feeds, DataFrame) else combine_price_feeds(feeds, source)
    spark = stacked.sparkSession
    if partition_exists(spark, root, load_date):
        return read_landed(spark, root, load_date)
    if stacked.isEmpty():
        raise EmptyFeedsError("every price feed is empty; nothing landed")
    return land_raw(stacked, [root], load_date, source, version=None)
