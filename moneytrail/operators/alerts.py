"""Reports over tiered rows and alerts (HIGH and MEDIUM tiers)."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moneytrail.functions.quantiles import values_at_ranks
from moneytrail.operators.scoring import HIGH, LOW, MEDIUM


def tier_summary(tiered: DataFrame) -> DataFrame:
    """Rows scored, count and share per tier, and confirmed positives."""
    agg = tiered.agg(
        F.count(F.lit(1)).cast("long").alias("rows_scored"),
        F.count_if(F.col("confidence_tier") == HIGH).cast("long").alias("high_count"),
        F.count_if(F.col("confidence_tier") == MEDIUM).cast("long").alias("medium_count"),
        F.count_if(F.col("confidence_tier") == LOW).cast("long").alias("low_count"),
        F.coalesce(F.sum(F.col("is_fraud").cast("long")), F.lit(0)).cast("long").alias("confirmed_positives"),
    )
    def share(c):
        return F.when(F.col("rows_scored") > 0, F.col(c) * 100 / F.col("rows_scored"))

    return agg.select(
        "rows_scored",
        "high_count",
        "medium_count",
        "low_count",
        share("high_count").alias("high_share_pct"),
        share("medium_count").alias("medium_share_pct"),
        share("low_count").alias("low_share_pct"),
        "confirmed_positives",
    )


def rule_breakdown(alerts: DataFrame) -> DataFrame:
    ml, rule = F.col("ml_flag") == 1, F.col("rule_flag") == 1
    return alerts.agg(
        F.count(F.lit(1)).cast("long").alias("alerts"),
        *[F.coalesce(F.sum(f"rule{i}_flag"), F.lit(0)).cast("long").alias(f"rule{i}_hits") for i in (1, 2, 3)],
        F.count_if(ml & ~rule).cast("long").alias("model_only"),
        F.count_if(rule & ~ml).cast("long").alias("rule_only"),
        F.count_if(ml & rule).cast("long").alias("both"),
    )


def search_alerts(
    alerts: DataFrame,
    text: str = "",
    tiers: Sequence[str] | None = None,
    bank_names: Sequence[str] | None = None,
    currencies: Sequence[str] | None = None,
    page: int = 1,
    page_size: int = 25,
) -> DataFrame:
    """Literal, case-insensitive text match on account or entity plus filters; one page.

    Matches are numbered in score order; the page is clamped to the range of
    pages, which needs the match count (one small aggregation).  The scores at
    the page's first and last place are found by rank, so only rows between
    them are sorted, however deep the page is.
    """
    df = alerts
    if text:
        needle = F.lit(text.lower())
        df = df.where(
            F.coalesce(F.contains(F.lower("account_id"), needle), F.lit(False))
            | F.coalesce(F.contains(F.lower("entity_name"), needle), F.lit(False))
        )
    if tiers is not None:
        df = df.where(F.col("confidence_tier").isin(*tiers))
    if bank_names is not None:
        df = df.where(F.col("bank_name").isin(*bank_names))
    if currencies is not None:
        df = df.where(F.col("receiving_currency").isin(*currencies))
    order = [
        F.col("anomaly_score").desc(),
        F.col("txn_time").desc(),
        F.col("account_id"),
        F.col("from_bank"),
        F.col("amount"),
    ]
    matches = df.count()
    if matches == 0:
        return _page_columns(df.limit(0).withColumn("position", F.lit(0).cast("long")))
    last = (matches + page_size - 1) // page_size
    page = min(max(1, page), last)
    start = (page - 1) * page_size
    score = F.coalesce(F.col("anomaly_score").cast("double"), F.lit(float("-inf")))
    first, final = matches - 1 - start, max(matches - start - page_size, 0)
    at = values_at_ranks(df.select(score.alias("v")), sorted({first, final}), matches, 10_000, 200_000)
    before = df.where(score > at[first]).count()
    rows = df.where(score.between(at[final], at[first])).orderBy(*order).limit(start - before + page_size)
    numbered = rows.withColumn("position", (F.row_number().over(Window.orderBy(*order)) + before).cast("long"))
    return _page_columns(numbered.where(F.col("position") > start))


def _page_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "position", "txn_time", "from_bank", "account_id", "amount", "entity_name", "bank_name",
        "receiving_currency", "confidence_tier", "anomaly_score",
    )


def alert_digest(alerts: DataFrame, k: int = 5) -> DataFrame:
    """One row: tier and confirmed row counts, score range, rule totals and the top k alerts."""
    order = [F.col("anomaly_score").desc(), F.col("account_id"), F.col("txn_time"), F.col("from_bank"), F.col("amount")]
    top = (
        alerts.orderBy(*order)
        .limit(k)
        .withColumn("_pos", F.row_number().over(Window.orderBy(*order)))
        .agg(
            F.transform(
                F.array_sort(
                    F.collect_list(
                        F.struct("_pos", "account_id", "txn_time", "amount", "anomaly_score", "confidence_tier")
                    )
                ),
                lambda s: F.struct(
                    s["account_id"].alias("account_id"),
                    s["txn_time"].alias("txn_time"),
                    s["amount"].alias("amount"),
                    s["anomaly_score"].alias("anomaly_score"),
                    s["confidence_tier"].alias("confidence_tier"),
                ),
            ).alias("top_alerts")
        )
    )
    stats = alerts.agg(
        F.count_if(F.col("confidence_tier") == HIGH).cast("long").alias("high_rows"),
        F.count_if(F.col("confidence_tier") == MEDIUM).cast("long").alias("medium_rows"),
        F.count_if(F.col("is_fraud") == 1).cast("long").alias("confirmed_rows"),
        F.min("anomaly_score").alias("min_score"),
        F.max("anomaly_score").alias("max_score"),
        *[F.coalesce(F.sum(f"rule{i}_flag"), F.lit(0)).cast("long").alias(f"rule{i}_total") for i in (1, 2, 3)],
    )
    return stats.crossJoin(top)
