"""Score bands from approximate percentile cut-offs (bounded rank error)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneytrail.operators.scoring import BANDS, BOTTOM_BAND


def approx_score_bands(tiered: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Bands against `percentile_approx` cut-offs; the cut-offs are one broadcast row."""
    cuts = tiered.agg(
        F.percentile_approx("anomaly_score", [p / 100 for p, _ in BANDS], accuracy).alias("_cuts")
    )
    expr = F.lit(BOTTOM_BAND)
    for i, (_, name) in reversed(list(enumerate(BANDS))):
        expr = F.when(F.col("anomaly_score") >= F.col("_cuts")[i], F.lit(name)).otherwise(expr)
    return tiered.crossJoin(F.broadcast(cuts)).select(
        "txn_time", "from_bank", "account_id", "amount", "anomaly_score", expr.alias("score_band")
    )
