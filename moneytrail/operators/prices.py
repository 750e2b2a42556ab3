"""Daily stock bars: cleaning into silver prices and the price marts.

Windows are partitioned by ticker and ordered by date, so each ticker's few
hundred bars are processed together and tickers spread across tasks.  Frames
count rows, not calendar days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moneytrail.operators.payments import stamp_lineage

SILVER_PRICE_COLUMNS = [
    "date",
    "ticker",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "dividends",
    "stock_splits",
    "ingestion_timestamp",
    "data_source",
    "load_date",
    "daily_return",
    "is_positive_day",
    "price_range",
    "price_change",
    "moving_avg_7d",
    "moving_avg_30d",
    "pipeline_version",
    "silver_processed_at",
]


def by_ticker() -> Window:
    return Window.partitionBy("ticker").orderBy("date")


def trailing(rows: int) -> Window:
    """The current row and up to `rows - 1` earlier rows of the same ticker."""
    return by_ticker().rowsBetween(1 - rows, 0)


def intraday_return(open_col: str = "open", close_col: str = "close"):
    """(close - open) / open * 100, 4 decimals; NULL when open is 0 or a price is NULL."""
    o, c = F.col(open_col), F.col(close_col)
    return F.when(o != 0, F.round((c - o) / o * 100, 4))


def type_bars(df: DataFrame) -> DataFrame:
    return df.withColumn("date", F.col("date").try_cast("date"))


def dedupe_bars(df: DataFrame) -> DataFrame:
    """One bar per (ticker, date): the newest landing, then the greatest close."""
    w = Window.partitionBy("ticker", "date").orderBy(
        F.col("ingestion_timestamp").desc_nulls_last(), F.col("close").desc_nulls_last()
    )
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def bar_features(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "daily_return": intraday_return(),
            "is_positive_day": F.coalesce(F.col("close") > F.col("open"), F.lit(False)),
            "price_range": F.round(F.col("high") - F.col("low"), 4),
        }
    )


def price_change(df: DataFrame) -> DataFrame:
    return df.withColumn("price_change", F.round(F.col("close") - F.lag("close").over(by_ticker()), 4))


def price_moving_averages(df: DataFrame, sizes=(7, 30), rounded: bool = True) -> DataFrame:
    cols = {}
    for n in sizes:
        avg = F.avg("close").over(trailing(n))
        cols[f"moving_avg_{n}d"] = F.round(avg, 4) if rounded else avg
    return df.withColumns(cols)


def clean_prices(raw: DataFrame, version: str = "v2.0") -> DataFrame:
    from moneytrail.operators.payments import normalize_columns

    df = dedupe_bars(type_bars(normalize_columns(raw, replace_dots=False)))
    df = price_moving_averages(price_change(bar_features(df)))
    if "pipeline_version" in df.columns:
        df = df.drop("pipeline_version")
    return stamp_lineage(df, version).select(*SILVER_PRICE_COLUMNS)


def daily_stock_summary(prices: DataFrame) -> DataFrame:
    return prices.select(
        "date", "ticker", "open", "high", "low", "close", "volume", intraday_return().alias("daily_return_pct")
    )


def moving_averages(prices: DataFrame) -> DataFrame:
    return prices.select(
        "ticker",
        "date",
        "close",
        F.avg("close").over(trailing(7)).alias("ma_7d"),
        F.avg("close").over(trailing(30)).alias("ma_30d"),
    )


def volatility_metrics(prices: DataFrame) -> DataFrame:
    """Rolling sample standard deviation of the close (not of returns)."""
    return prices.select(
        "ticker",
        "date",
        "close",
        F.stddev_samp("close").over(trailing(7)).alias("volatility_7d"),
        F.stddev_samp("close").over(trailing(30)).alias("volatility_30d"),
    )


def stocks_performance_ranking(prices: DataFrame) -> DataFrame:
    """Per ticker prices and returns, ranked by total return (ties share a rank).

    The per-ticker figures are one aggregation; only the resulting one-row-per-
    ticker table is ranked in a single ordered window.
    """
    first_last = prices.groupBy("ticker").agg(
        F.min_by("close", "date").alias("_start"),
        F.max_by("close", "date").alias("_latest"),
        F.max("close").alias("_peak"),
        F.min("close").alias("_trough"),
        F.avg("daily_return").alias("_avg_ret"),
        F.count(F.lit(1)).alias("trading_days"),
    )
    total = F.when(F.col("_start") != 0, F.round((F.col("_latest") - F.col("_start")) / F.col("_start") * 100, 4))
    ranked = first_last.withColumn("total_return_pct", total)
    return ranked.select(
        "ticker",
        F.round("_start", 2).alias("start_price"),
        F.round("_latest", 2).alias("latest_price"),
        F.round("_peak", 2).alias("peak_price"),
        F.round("_trough", 2).alias("trough_price"),
        "total_return_pct",
        F.round("_avg_ret", 4).alias("avg_daily_return_pct"),
        F.col("trading_days").cast("long"),
        F.rank().over(Window.orderBy(F.col("total_return_pct").desc_nulls_last())).cast("int").alias("performance_rank"),
    )


def ticker_summary(prices: DataFrame) -> DataFrame:
    return prices.groupBy("ticker").agg(
        F.count(F.lit(1)).cast("long").alias("trading_days"),
        F.round(F.avg("close"), 2).alias("avg_close"),
        F.round(F.avg("daily_return"), 4).alias("avg_daily_return_pct"),
        F.round(F.avg("price_range"), 2).alias("avg_daily_range"),
        F.count_if(F.coalesce(F.col("is_positive_day"), F.lit(False))).cast("long").alias("positive_days"),
    )


def price_failed_rows(prices: DataFrame) -> DataFrame:
    return prices.where(F.col("high") < F.col("low")).select("ticker", "date", "open", "high", "low", "close")
