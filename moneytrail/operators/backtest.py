"""Replay of payment detection, each day judged by what was known before it.

Cut-offs that are taken over a whole population look better than they would
have been: they know the future.  Here every figure that a day's alerts depend
on comes from earlier days only, and still no day costs a pass of its own:
payments are counted by day and score range, running totals over these counts
give all days at once, and only the few ranges that hold a cut are read again.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moneytrail.functions.exprs import MONEY
from moneytrail.sources.catalog import store_rows

#: Score ranges of the first count, and into how many each range that holds a cut is split for the second.
RANGES, FINER = 1000, 100


def _earlier(keys: list[str]) -> Window:
    """Rows with equal `keys` of all earlier days."""
    return Window.partitionBy(*keys).orderBy("day").rangeBetween(Window.unboundedPreceding, -1)


def _in_ranges(values: DataFrame, edges: list[float]) -> DataFrame:
    splits = [-math.inf, *sorted({e for e in edges if math.isfinite(e)}), math.inf]
    if len(splits) < 3:
        splits.insert(1, 0.0)
    return Bucketizer(splits=splits, inputCol="value", outputCol="range").transform(values).withColumn("range", F.col("range").cast("int"))


def _wanted(ranged: DataFrame, share: float) -> DataFrame:
    """The two ranks next to every day's quantile: day, weight of the upper one, rank, its range, its place there, and the range's size."""
    counts = store_rows(ranged.groupBy("day", "range").count())
    days, ranges = counts.select("day").distinct(), counts.select(F.collect_set("range")).scalar()
    grid = days.withColumn("range", F.explode(ranges)).join(counts, ["day", "range"], "left")
    past = grid.withColumn("size", F.coalesce(F.sum("count").over(_earlier(["range"])), F.lit(0)))
    upto = past.withColumns({"n": F.sum("size").over(Window.partitionBy("day")), "end": F.sum("size").over(Window.partitionBy("day").orderBy("range"))})
    at = (F.col("n") - 1) * F.lit(share)
    ranks = upto.where("size > 0").withColumn("weight", at - F.floor(at)).withColumn("rank", F.explode(F.array_distinct(F.array(F.floor(at), F.ceil(at)))))
    return ranks.withColumn("place", F.col("rank") - F.col("end") + F.col("size")).where("place >= 0 and place < size").select("day", "weight", "rank", "range", "place", "size")


def past_quantiles(values: DataFrame, share: float, few: int = 10_000_000) -> DataFrame:
    """For every `day` (a whole number) the quantile `cut` of `value` over all earlier days; none for the first.

    Quantiles are interpolated between the closest ranks and exact.  Missing
    values count for nothing.  few: how many values may be read again for all
    days together without splitting their ranges first.
    """
    values = values.select("day", F.col("value").cast("double").alias("value")).where("value is not null and not isnan(value)")
    edges = values.agg(F.percentile_approx("value", [i / RANGES for i in range(1, RANGES)])).first()[0] or []
    ranged = _in_ranges(values, edges)
    wanted = store_rows(_wanted(ranged, share))
    if (wanted.agg(F.sum("size")).first()[0] or 0) > few:
        inner = ranged.join(wanted.select("range").distinct(), "range", "left_semi").groupBy("range")
        finer = inner.agg(F.percentile_approx("value", [i / FINER for i in range(FINER + 1)]).alias("edges")).collect()
        ranged = _in_ranges(values, edges + [e for r in finer for e in r["edges"]])
        wanted = store_rows(_wanted(ranged, share))
    inside = ranged.join(wanted.select("range").distinct(), "range", "left_semi").groupBy("range", F.col("day").alias("of"), "value").count()
    known = wanted.join(inside, "range").where(F.col("of") < F.col("day")).groupBy("day", "weight", "rank", "place", "value").agg(F.sum("count").alias("count"))
    reached = F.sum("count").over(Window.partitionBy("day", "rank").orderBy("value")) > F.col("place")
    at_rank = known.withColumn("reached", reached).where("reached").groupBy("day", "weight", "rank").agg(F.min("value").alias("value"))
    low, high = F.min("value"), F.max("value")
    return at_rank.groupBy("day").agg((low + (high - low) * F.first("weight")).alias("cut"))


def _percent(part: str, whole: Column) -> Column:
    return F.when(whole > 0, F.col(part) * 100 / whole)


def backtest_detection(tiered: DataFrame, contamination: float = 0.013, corridor_payments: int = 100, corridor_pct: float = 0.5) -> DataFrame:
    """How each day's alerts would have met the labels, one row per date but the first.

    `tiered` holds scored payments with txn_time, banks, amount, raw_score,
    is_cross_currency, rule1_flag and is_fraud.  The model flags scores above the
    past's 1 - contamination quantile.  The rules flag large wires, cross-currency
    payments above the past's mean amount, and corridors with more than
    `corridor_payments` past payments of which more than `corridor_pct` percent
    were laundering.  Later payments never change an earlier date's row.
    """
    day = F.unix_date(F.to_date("txn_time")).alias("day")
    rows = store_rows(tiered.select(day, "from_bank", "to_bank", "amount", "raw_score", "is_cross_currency", "rule1_flag", "is_fraud"))
    cuts = past_quantiles(rows.select("day", F.col("raw_score").alias("value")), 1 - contamination)
    # From here on there is one row a date, so one task can run over them.
    days = rows.groupBy("day").agg(F.sum(F.col("amount").cast(MONEY)).alias("total"), F.count("amount").alias("n"))
    before = _earlier([])
    mean = (F.sum("total").over(before).cast("double") / F.sum("n").over(before)).alias("mean")
    known = days.select("day", mean, F.min("day").over(Window.partitionBy()).alias("first")).join(cuts, "day", "left")

    def holds(condition: Column) -> Column:
        return F.coalesce(condition, F.lit(False))

    judged = rows.join(F.broadcast(known), "day")
    kinds = {
        "model": holds(F.col("raw_score") > F.col("cut")),
        "rule": holds(F.col("rule1_flag") == 1) | holds((F.col("is_cross_currency") == 1) & (F.col("amount") > F.col("mean"))),
        "fraud": holds(F.col("is_fraud") == 1),
    }
    # Corridors are judged after counting, so a busy one is a few rows a day.
    counts = judged.withColumns(kinds).groupBy("day", "first", "cut", "from_bank", "to_bank", *kinds).agg(F.count("*").alias("n"))
    corridor = _earlier(["from_bank", "to_bank"])
    payments, laundering = F.sum("n").over(corridor), F.sum(F.when(F.col("fraud"), F.col("n")).otherwise(0)).over(corridor)
    hot = holds((payments > corridor_payments) & (laundering * 100 > payments * corridor_pct))
    counts = counts.withColumn("hot", hot).withColumn("rule", F.col("rule") | F.col("hot")).where("day > first")

    def number(condition: str) -> Column:
        return F.coalesce(F.sum(F.when(F.expr(condition), F.col("n"))), F.lit(0))

    found = counts.groupBy("day").agg(
        F.sum("n").alias("scored_count"),
        number("fraud").alias("fraud_count"),
        F.first("cut").alias("score_cut"),
        number("model and rule").alias("high_count"),
        number("model != rule").alias("medium_count"),
        number("fraud and (model or rule)").alias("confirmed_alerts"),
    )
    return found.select(
        F.date_from_unix_date("day").alias("transaction_date"),
        *found.columns[1:],
        _percent("confirmed_alerts", F.col("high_count") + F.col("medium_count")).alias("precision_pct"),
        _percent("confirmed_alerts", F.col("fraud_count")).alias("recall_pct"),
    )
