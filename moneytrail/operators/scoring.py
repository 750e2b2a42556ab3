"""Calibration, rules, confidence tiers and score bands for scored rows.

All statistics (minimum, maximum, mean, quantiles) are taken over the scored
population after any filter.  They are single numbers: quantiles come from
`exact_quantiles`, which never gathers the column in one task, and the others
from one aggregation; they enter the plan as literals.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moneytrail.functions.quantiles import exact_quantiles, place_among

HIGH, MEDIUM, LOW = "HIGH", "MEDIUM", "LOW"

# Score bands, best first, with the percentile of anomaly_score each starts at.
BANDS = [
    (80, "Top 20% — Critical"),
    (60, "Top 40% — High"),
    (40, "Top 60% — Elevated"),
    (20, "Top 80% — Moderate"),
]
BOTTOM_BAND = "Bottom 20% — Low"

PAYMENT_TIER_COLUMNS = [
    "txn_time",
    "from_bank",
    "account_id",
    "amount",
    "to_bank",
    "payment_format",
    "receiving_currency",
    "entity_name",
    "bank_name",
    "is_fraud",
    "is_cross_currency",
    "is_high_value_wire",
    "is_wire",
    "bank_pair_launder_rate",
    "raw_score",
    "anomaly_score",
    "ml_flag",
    "rule1_flag",
    "rule2_flag",
    "rule3_flag",
    "rule_flag",
    "confidence_tier",
    "score_band",
]

BALANCE_TIER_COLUMNS = [
    "account_id",
    "type",
    "amount",
    "balance_gap",
    "gap_ratio",
    "dest_drain",
    "is_fraud",
    "raw_score",
    "anomaly_score",
    "ml_flag",
    "rule_flag",
    "confidence_tier",
]


SWEEP_SCHEMA = (
    "contamination decimal(4,3), score_cut double, ml_count bigint, high_count bigint, medium_count bigint, "
    "confirmed_high bigint, confirmed_alerts bigint, precision_pct double, recall_pct double"
)


def check_contamination(contamination: float, lo: float = 0.005, hi: float = 0.10) -> None:
    if not lo <= contamination <= hi:
        raise ValueError(f"contamination must lie in [{lo}, {hi}], got {contamination}")


def calibrate_scores(df: DataFrame, contamination: float = 0.013, score_col: str = "raw_score") -> DataFrame:
    """`anomaly_score`: min-max to 0-100 (all 0 when constant); `ml_flag`: above the 1 - contamination quantile."""
    stats = df.agg(F.min(score_col).alias("lo"), F.max(score_col).alias("hi")).first()
    lo, hi = stats["lo"], stats["hi"]
    (cut,) = exact_quantiles(df, score_col, [1.0 - contamination])
    raw = F.col(score_col)
    if lo is None or hi is None or hi <= lo:
        anomaly = F.lit(0.0)
    else:
        anomaly = (raw - F.lit(lo)) / F.lit(hi - lo) * 100
    flag = (raw > F.lit(cut)).cast("int") if cut is not None else F.lit(0)
    return df.withColumns({"anomaly_score": anomaly, "ml_flag": F.coalesce(flag, F.lit(0))})


def payment_rules(df: DataFrame, wire_amount: float = 100_000, corridor_pct: float = 0.5) -> DataFrame:
    """Rule 1: large wire; rule 2: cross-currency above the mean amount; rule 3: hot corridor."""
    mean = df.agg(F.avg("amount").alias("m")).first()["m"]
    mean = 0.0 if mean is None else mean
    r1 = (F.col("is_wire") == 1) & (F.col("amount") > wire_amount)
    r2 = (F.col("is_cross_currency") == 1) & (F.col("amount") > F.lit(mean))
    r3 = F.col("bank_pair_launder_rate") > corridor_pct
    out = df.withColumns(
        {
            "rule1_flag": F.coalesce(r1, F.lit(False)).cast("int"),
            "rule2_flag": F.coalesce(r2, F.lit(False)).cast("int"),
            "rule3_flag": F.coalesce(r3, F.lit(False)).cast("int"),
        }
    )
    fired = (F.col("rule1_flag") + F.col("rule2_flag") + F.col("rule3_flag")) > 0
    return out.withColumn("rule_flag", fired.cast("int"))


def quantile_vote(df: DataFrame, cols=("amount", "balance_gap", "gap_ratio"), q: float = 0.75, min_votes: int = 2, cutoffs=None) -> DataFrame:
    """`rule_flag` when at least `min_votes` columns are at or above their q quantile."""
    if cutoffs is None:
        cutoffs = [exact_quantiles(df, c, [q])[0] for c in cols]
    votes = None
    for c, cut in zip(cols, cutoffs):
        v = F.coalesce((F.col(c) >= F.lit(cut)).cast("int"), F.lit(0)) if cut is not None else F.lit(0)
        votes = v if votes is None else votes + v
    return df.withColumn("rule_flag", (votes >= min_votes).cast("int"))


def tier_expr() -> Column:
    ml, rule = F.col("ml_flag") == 1, F.col("rule_flag") == 1
    return F.when(ml & rule, HIGH).when(ml | rule, MEDIUM).otherwise(LOW)


def band_expr(cutoffs: list) -> Column:
    """Bands by `>=` against the 80th, 60th, 40th and 20th percentile cut-offs."""
    expr = F.lit(BOTTOM_BAND)
    for (_, name), cut in reversed(list(zip(BANDS, cutoffs))):
        if cut is not None:
            expr = F.when(F.col("anomaly_score") >= F.lit(cut), F.lit(name)).otherwise(expr)
    return expr


def score_bands(df: DataFrame, cutoffs=None) -> DataFrame:
    """Bands from interpolated percentiles of `anomaly_score`; equal scores share a band."""
    if cutoffs is None:
        cutoffs = exact_quantiles(df, "anomaly_score", [p / 100 for p, _ in BANDS])
    return df.withColumn("score_band", band_expr(cutoffs))


def tier_payments(scored: DataFrame, contamination: float = 0.013) -> DataFrame:
    """Calibrate a payment raw score, apply the three rules, tier and band every row."""
    out = calibrate_scores(scored, contamination)
    out = payment_rules(out)
    out = out.withColumn("confidence_tier", tier_expr())
    return score_bands(out).select(*PAYMENT_TIER_COLUMNS)


def tier_balance(scored: DataFrame, contamination: float = 0.013) -> DataFrame:
    """Calibrate a balance raw score, apply the quantile vote and tier every row."""
    out = quantile_vote(calibrate_scores(scored, contamination))
    return out.withColumn("confidence_tier", tier_expr()).select(*BALANCE_TIER_COLUMNS)


def contamination_sweep(tiered: DataFrame, settings: Sequence[float]) -> DataFrame:
    """Flags and label agreement of scored payments for every contamination setting.

    `tiered` holds raw_score, rule_flag and is_fraud.  All cuts come from one
    selection of quantiles.  One pass then counts the rows between neighbouring
    cuts; running totals over these few counts give the figures of every
    setting, so another setting costs no further pass.
    """
    spark = tiered.sparkSession
    settings = sorted(settings)
    cuts = exact_quantiles(tiered, "raw_score", [1.0 - s for s in settings])
    points = sorted({cut for cut in cuts if cut is not None})
    groups = tiered.groupBy(place_among(F.col("raw_score"), points).alias("place"), F.col("rule_flag").alias("rule"), F.col("is_fraud").alias("fraud")).count().collect()
    # Cuts fall as the setting rises: a row above a cut is above those of all larger settings too.
    counts = []
    for group in groups:
        exceeded = (group["place"] or 0) // 2
        counts.append(group.asDict() | {"first": cuts.index(points[exceeded - 1]) if exceeded else len(cuts)})
    out = []
    for place, setting in enumerate(settings):
        above = [r for r in counts if r["first"] <= place]
        high = [r for r in above if r["rule"] == 1]
        alerts = above + [r for r in counts if r["first"] > place and r["rule"] == 1]
        n_above, n_high, n_alerts = (sum(r["count"] for r in rows) for rows in (above, high, alerts))
        hit_high, hit_alerts, n_fraud = (sum(r["count"] for r in rows if r["fraud"] == 1) for rows in (high, alerts, counts))
        precision, recall = (hit_alerts * 100 / n if n else None for n in (n_alerts, n_fraud))
        out.append((Decimal(str(setting)), cuts[place], n_above, n_high, n_alerts - n_high, hit_high, hit_alerts, precision, recall))
    return spark.createDataFrame(out, SWEEP_SCHEMA)


def alerts_only(tiered: DataFrame) -> DataFrame:
    return tiered.where(F.col("confidence_tier").isin(HIGH, MEDIUM))
