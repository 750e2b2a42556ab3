"""Data-quality checks as DataFrames.

A check is a named aggregate metric plus a pass rule.  A suite's scalar
metrics are computed in one aggregation (one scan) and unpivoted to one row
per check: `check_name, metric_value, passed`.  Duplicate-key checks need a
grouping of their own and are joined in as one-row results.  A NULL metric
fails.  `run_checks` either raises (a gate before a write) or only logs.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

log = logging.getLogger("moneytrail")

RESULT_SCHEMA = StructType(
    [
        StructField("check_name", StringType()),
        StructField("metric_value", DoubleType()),
        StructField("passed", BooleanType()),
    ]
)


@dataclass
class Check:
    name: str
    metric: Callable[[], Column] | None
    passes: Callable[[Column], Column]
    duplicate_key: Sequence[str] | None = None


class QualityGateError(RuntimeError):
    pass


def row_count_between(name: str, lo: float, hi: float) -> Check:
    return Check(name, lambda: F.count(F.lit(1)), lambda m: (m >= lo) & (m <= hi))


def row_count_equals(name: str, n: int) -> Check:
    return Check(name, lambda: F.count(F.lit(1)), lambda m: m == n)


def not_null(name: str, column: str) -> Check:
    return Check(name, lambda: F.count_if(F.col(column).isNull()), lambda m: m == 0)


def minimum(name: str, column: str, bound: float, strict: bool = True) -> Check:
    return Check(name, lambda: F.min(column), (lambda m: m > bound) if strict else (lambda m: m >= bound))


def maximum(name: str, column: str, bound: float, strict: bool = True) -> Check:
    return Check(name, lambda: F.max(column), (lambda m: m < bound) if strict else (lambda m: m <= bound))


def valid_values(name: str, column: str, values: Sequence) -> Check:
    return Check(
        name,
        lambda: F.count_if(F.col(column).isNotNull() & ~F.col(column).isin(*values)),
        lambda m: m == 0,
    )


def metric(name: str, measured: Callable[[], Column], passes: Callable[[Column], Column]) -> Check:
    """Any aggregate of the table, such as a mean or a share, and the condition that it has to meet."""
    return Check(name, measured, passes)


def distinct_count_equals(name: str, column: str, n: int) -> Check:
    return Check(name, lambda: F.count_distinct(column), lambda m: m == n)


def failing_rows(name: str, predicate: Callable[[], Column]) -> Check:
    """Passes when no row satisfies `predicate` (e.g. high < low)."""
    return Check(name, lambda: F.count_if(predicate()), lambda m: m == 0)


def unique_key(name: str, columns: Sequence[str]) -> Check:
    return Check(name, None, lambda m: m == 0, duplicate_key=list(columns))


def check_results(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """One row per check with its observed metric and outcome (lazy)."""
    checks = list(checks)
    scalar = [c for c in checks if c.metric is not None]
    metrics = df.agg(*[c.metric().cast("double").alias(f"_m{i}") for i, c in enumerate(scalar)]) if scalar else None
    names = {id(c): f"_m{i}" for i, c in enumerate(scalar)}
    for j, c in enumerate(checks):
        if c.duplicate_key is None:
            continue
        dup = (
            df.groupBy(*c.duplicate_key)
            .count()
            .agg(F.count_if(F.col("count") > 1).cast("double").alias(f"_d{j}"))
        )
        metrics = dup if metrics is None else metrics.crossJoin(dup)
        names[id(c)] = f"_d{j}"
    rows = []
    for c in checks:
        m = F.col(names[id(c)])
        rows.append(
            F.struct(
                F.lit(c.name).alias("check_name"),
                m.alias("metric_value"),
                F.coalesce(c.passes(m), F.lit(False)).alias("passed"),
            )
        )
    return metrics.select(F.inline(F.array(*rows)))


def run_checks(df: DataFrame, checks: Sequence[Check], on_fail: str = "warn", suite: str = "checks") -> DataFrame:
    """Run a suite once; raise on failure (`on_fail="raise"`) or log it.

    The results are a handful of rows (one per check), so they are collected
    and returned as a small DataFrame without running the suite again.
    """
    results = check_results(df, checks).collect()
    failed = [r for r in results if not r["passed"]]
    for r in failed:
        log.warning("%s: check %s failed (metric %s)", suite, r["check_name"], r["metric_value"])
    if failed and on_fail == "raise":
        raise QualityGateError(f"{suite}: {', '.join(r['check_name'] for r in failed)} failed")
    return df.sparkSession.createDataFrame([tuple(r) for r in results], RESULT_SCHEMA)


# --- stored suites ----------------------------------------------------------

TRANSFER_TYPES = ["TRANSFER", "CASH_OUT", "PAYMENT", "DEBIT", "CASH_IN"]


def _gate() -> list[Check]:
    return [
        minimum("positive_amounts", "amount_paid", 0, strict=True),
        not_null("non_null_timestamp", "timestamp"),
        valid_values("valid_labels", "is_laundering", [0, 1]),
        not_null("non_null_labels", "is_laundering"),
    ]


class _Suite:
    """Lazily built list of checks (columns need an active session)."""

    def __init__(self, build):
        self._build = build

    def __iter__(self):
        return iter(self._build())

    def __len__(self):
        return len(self._build())


SILVER_PAYMENT_GATE = _Suite(_gate)

SILVER_ACCOUNT_CHECKS = _Suite(
    lambda: [not_null("null_account_number", "account_number"), not_null("null_bank_name", "bank_name")]
)

SILVER_PRICE_CHECKS = _Suite(
    lambda: [not_null("null_close", "close"), minimum("positive_close", "close", 0, strict=True)]
)


def balance_suite(row_min: int = 6_000_000, row_max: int = 7_000_000) -> list[Check]:
    """The ten stored checks on cleaned mobile-money transfers."""
    return [
        row_count_between("row_count_in_range", row_min, row_max),
        not_null("no_null_amounts", "amount"),
        minimum("no_zero_amounts", "amount", 0, strict=True),
        valid_values("fraud_flag_valid", "isFraud", [0, 1]),
        maximum("fraud_rate_sanity", "isFraud", 1, strict=False),
        valid_values("valid_transaction_types", "type", TRANSFER_TYPES),
        minimum("no_negative_origin_balance", "oldbalanceOrg", 0, strict=False),
        not_null("discrepancy_flag_exists", "is_balance_discrepancy"),
        not_null("risk_flag_exists", "risk_flag"),
        not_null("processing_timestamp_exists", "silver_processed_at"),
    ]


def price_suite(expected_rows: int = 2505, expected_tickers: int = 5) -> list[Check]:
    """The eleven stored checks on cleaned daily bars."""
    return [
        row_count_equals("exact_stock_record_count", expected_rows),
        not_null("no_null_close_prices", "close"),
        minimum("no_invalid_close_prices", "close", 0, strict=True),
        distinct_count_equals("all_tickers_present", "ticker", expected_tickers),
        unique_key("no_duplicate_ticker_dates", ["ticker", "date"]),
        not_null("no_null_dates", "date"),
        failing_rows("high_above_low", lambda: F.col("high") < F.col("low")),
        not_null("moving_avg_7d_populated", "moving_avg_7d"),
        maximum("daily_return_upper_bound", "daily_return", 50, strict=True),
        minimum("daily_return_lower_bound", "daily_return", -50, strict=True),
        not_null("processing_timestamp_exists", "silver_processed_at"),
    ]


# --- tests on stored marts ----------------------------------------------------

# (mart, column) pairs that must never be NULL, and the unique key test.
MART_NOT_NULL = [
    ("stocks_performance_ranking", "ticker"),
    ("stocks_performance_ranking", "performance_rank"),
    ("daily_transaction_summary", "transaction_date"),
    ("daily_transaction_summary", "laundering_count"),
    ("aml_risk_indicators", "account_id"),
    ("investigation_queue", "account_id"),
    ("investigation_queue", "priority_score"),
    ("flagged_account_transactions", "account_id"),
    ("flagged_account_transactions", "amount"),
    ("flagged_account_transactions", "payment_format"),
    ("transaction_market_context", "transaction_date"),
    ("transaction_market_context", "laundering_intensity_vs_10d_avg"),
    ("entity_laundering_profile", "entity_name"),
    ("entity_laundering_profile", "laundering_rate_pct"),
    ("cross_bank_flow", "from_bank"),
    ("cross_bank_flow", "to_bank"),
]
MART_UNIQUE = [("investigation_queue", "account_id")]


def mart_tests(marts: dict[str, DataFrame]) -> DataFrame:
    """Failing-row counts of the not-null and unique tests, one row per test.

    Each mart is scanned once for all of its not-null columns.
    """
    parts = []
    by_mart: dict[str, list[str]] = {}
    for mart, column in MART_NOT_NULL:
        by_mart.setdefault(mart, []).append(column)
    for mart, columns in by_mart.items():
        agg = marts[mart].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        rows = [
            F.struct(
                F.lit(mart).alias("mart_name"),
                F.lit(c).alias("column_name"),
                F.lit("not_null").alias("test_name"),
                F.col(c).cast("long").alias("failing_rows"),
            )
            for c in columns
        ]
        parts.append(agg.select(F.inline(F.array(*rows))))
    for mart, column in MART_UNIQUE:
        dup = (
            marts[mart]
            .groupBy(column)
            .count()
            .agg(F.coalesce(F.sum(F.when(F.col("count") > 1, F.col("count"))), F.lit(0)).cast("long").alias("failing_rows"))
        )
        parts.append(
            dup.select(
                F.lit(mart).alias("mart_name"), F.lit(column).alias("column_name"), F.lit("unique").alias("test_name"), "failing_rows"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failing_rows") == 0)


def run_mart_tests(marts: dict[str, DataFrame]) -> DataFrame:
    """Run the mart tests once, log those that fail and return the few result rows."""
    tests = mart_tests(marts)
    results = tests.collect()
    for r in results:
        if not r["passed"]:
            log.warning("mart test %s.%s %s failed: %s rows", r["mart_name"], r["column_name"], r["test_name"], r["failing_rows"])
    return tests.sparkSession.createDataFrame(results, tests.schema)


# --- drift monitors ------------------------------------------------------------


def zscore_against_previous(df: DataFrame, value_col: str, order_col: str, window: int, z: float, partition: Sequence[str] = ()) -> DataFrame:
    """Mean and sample deviation of the up to `window` preceding rows, and the z-score."""
    w = Window.partitionBy(*partition).orderBy(order_col).rowsBetween(-window, -1)
    mean = F.avg(value_col).over(w)
    sd = F.stddev_samp(value_col).over(w)
    n = F.count(value_col).over(w)
    out = df.withColumns({"baseline_mean": F.when(n > 0, mean), "baseline_stddev": sd, "_n": n})
    zscore = F.when(
        (F.col("_n") >= 2) & (F.col("baseline_stddev") != 0),
        (F.col(value_col) - F.col("baseline_mean")) / F.col("baseline_stddev"),
    )
    return (
        out.withColumn("z_score", zscore)
        .withColumn("is_anomaly", F.coalesce(F.abs(F.col("z_score")) > z, F.lit(False)))
        .drop("_n")
    )


def volume_anomalies(daily: DataFrame, window: int = 7, z: float = 3.0) -> DataFrame:
    """Days whose payment count is unusual against the preceding days."""
    rows = daily.select("transaction_date", F.col("total_transactions").cast("long").alias("row_count"))
    return zscore_against_previous(rows, "row_count", "transaction_date", window, z).select(
        "transaction_date", "row_count", "baseline_mean", "baseline_stddev", "z_score", "is_anomaly"
    )


def column_anomalies(df: DataFrame, column: str, period: Column, window: int = 7, z: float = 3.0, period_name: str = "period") -> DataFrame:
    """Null count, mean, minimum and maximum of a column per period, each
    against its preceding periods; one row per (period, metric)."""
    per = df.groupBy(period.alias(period_name)).agg(
        F.count_if(F.col(column).isNull()).cast("double").alias("null_count"),
        F.avg(column).cast("double").alias("mean"),
        F.min(column).cast("double").alias("min"),
        F.max(column).cast("double").alias("max"),
    )
    long = per.unpivot(period_name, ["null_count", "mean", "min", "max"], "metric", "value")
    return zscore_against_previous(long, "value", period_name, window, z, partition=["metric"]).select(
        period_name, "metric", "value", "baseline_mean", "baseline_stddev", "z_score", "is_anomaly"
    )


#: Changes that are ordinary whatever the earlier runs looked like, as a share of the usual value or, for shares, as they are.
RUN_TOLERANCE = {"accounts": 0.03, "null_share": 0.01, "mean": 0.01, "min": 0.01, "max": 0.01}


def run_drift(runs: DataFrame, column: str, run: str, entity: str, history: int = 14, limit: float = 5.0) -> DataFrame:
    """Compare each run's scores with those of the runs before it.

    `runs` holds one row per run and entity.  Repeated rows and reruns count
    once: an entity with several scores in a run keeps the highest.  Per run,
    the number of entities, the share without a score, and the mean, lowest and
    highest score are set against the median of the last `history` runs, however
    many days lie between them.  Distance is measured in median deviations, so
    one bad run neither hides the next nor makes a good one look bad.
    """
    once = runs.groupBy(run, entity).agg(F.max(column).alias(column))
    per_run = once.groupBy(run).agg(
        F.count("*").cast("double").alias("accounts"),
        (F.count_if(F.col(column).isNull()) / F.count("*")).alias("null_share"),
        F.avg(column).alias("mean"),
        F.min(column).cast("double").alias("min"),
        F.max(column).cast("double").alias("max"),
    )
    long = per_run.unpivot(run, list(RUN_TOLERANCE), "metric", "value")
    before = Window.partitionBy("metric").orderBy(run).rowsBetween(-history, -1)
    usual = long.withColumn("_before", F.collect_list("value").over(before)).withColumn("usual_value", _median(F.col("_before")))
    spread = 1.4826 * _median(F.transform("_before", lambda v: F.abs(v - F.col("usual_value"))))
    tolerance = F.create_map(*(F.lit(x) for pair in RUN_TOLERANCE.items() for x in pair))[F.col("metric")]
    least = tolerance * F.when(F.col("metric") == "null_share", 1.0).otherwise(F.abs("usual_value"))
    distance = F.when(F.size("_before") >= 3, (F.col("value") - F.col("usual_value")) / F.greatest(spread, least))
    return usual.withColumn("distance", distance).select(
        run, "metric", "value", "usual_value", "distance", F.coalesce(F.abs("distance") > limit, F.lit(False)).alias("is_anomaly")
    )


def _median(values: Column) -> Column:
    ordered = F.array_sort(values)
    middle = F.size(values) / 2
    return F.when(F.size(values) > 0, (F.get(ordered, F.ceil(middle).cast("int") - 1) + F.get(ordered, F.floor(middle).cast("int"))) / 2)


def profile_table(df: DataFrame) -> DataFrame:
    """Columns with their Spark type names, in stored order, beside the row count."""
    spark = df.sparkSession
    cols = spark.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
        "ordinal int, column_name string, data_type string",
    )
    count = df.agg(F.count(F.lit(1)).cast("long").alias("row_count"))
    return cols.crossJoin(F.broadcast(count)).orderBy("ordinal")
