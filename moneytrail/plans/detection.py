"""Anomaly detection jobs: payments and mobile-money transfers.

Inputs are the silver tables; every row is scored (sampling is optional).  The
standardised feature table is checkpointed once, so fitting, scoring and the
calibration statistics all read the same stored rows instead of recomputing
the cleaning steps.  Fitted trees are stored as a small Parquet table.
"""

from __future__ import annotations

import logging

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneytrail import tables
from moneytrail.operators import balance as bal
from moneytrail.operators import features as feat
from moneytrail.operators import forest as iforest
from moneytrail.operators import marts
from moneytrail.operators import sampling
from moneytrail.operators import scoring
from moneytrail.operators.alerts import tier_summary
from moneytrail.operators.findings import record_findings, risk_findings
from moneytrail.sources.catalog import store_rows, lake_dir, new_stamp, newest_complete, source_dir
from moneytrail.plans.silver import reused_silver, silver_account_rows, silver_balance_rows, silver_price_rows

log = logging.getLogger("moneytrail")

Z_PAYMENT = [f"{c}_z" for c in feat.PAYMENT_FEATURES]
Z_BALANCE = [f"{c}_z" for c in feat.BALANCE_FEATURES]
DISCREPANCY_KEY = bal.DISCREPANCY_COLUMNS
MIN_BALANCE_ROWS = 10


def enriched_payments(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Detector input rows with corridor and queue context.

    Both are stored first: knowing their size, Spark need not shuffle all payments to join a small table.
    """
    corridors = store_rows(marts.cross_bank_flow(txns, accounts))
    queue = store_rows(marts.investigation_queue(txns, accounts, ordered=False))
    return feat.enrich_for_scoring(marts.aml_risk_indicators(txns), corridors, queue)


def enrich_for_scoring(spark: SparkSession, root: str) -> DataFrame:
    txns = reused_silver(spark, root)
    return enriched_payments(txns, silver_account_rows(spark, root)).select(*feat.ENRICHED_COLUMNS)


def payment_feature_table(enriched: DataFrame, payment_format: str | None = None) -> DataFrame:
    """Features and their z-scores over the (optionally filtered) population.

    The rows are stored once: the population's moments and all later steps read them again.
    """
    return feat.standardize(feat.payment_features(store_rows(enriched), payment_format), feat.PAYMENT_FEATURES)


AML_FEATURE_COLUMNS = [
    "txn_time",
    "from_bank",
    "account_id",
    "amount",
    "log_amount",
    "is_cross_currency",
    "is_high_value_wire",
    "is_wire",
    "is_ach",
    "amount_x_cross_ccy",
    "amount_x_wire",
] + Z_PAYMENT


def aml_features(spark: SparkSession, root: str, payment_format: str | None = None) -> DataFrame:
    return payment_feature_table(enrich_for_scoring(spark, root), payment_format).select(*AML_FEATURE_COLUMNS)


def save_forest(spark: SparkSession, forest: iforest.IsolationForest, name: str) -> str:
    """Store the fitted trees (a few hundred nodes each) as the newest version of a model."""
    path = f"{lake_dir(spark)}/models/{name}/version-{new_stamp()}"
    nodes = forest.to_pandas()
    nodes["features"] = ",".join(forest.features)
    nodes["sample_size"] = forest.sample_size
    nodes["max_depth"] = forest.max_depth
    spark.createDataFrame(pa.Table.from_pandas(nodes, preserve_index=False)).coalesce(1).write.parquet(path)
    return path


def load_forest(spark: SparkSession, name: str) -> iforest.IsolationForest:
    pdf = spark.read.parquet(newest_complete(spark, f"{lake_dir(spark)}/models/{name}/version-*")).toPandas()
    features = pdf["features"].iloc[0].split(",")
    return iforest.IsolationForest.from_nodes(
        pdf, features, int(pdf["sample_size"].iloc[0]), int(pdf["max_depth"].iloc[0])
    )


def score_payments(
    enriched: DataFrame,
    payment_format: str | None = None,
    n_trees: int = 100,
    sample_size: int = 256,
    seed: int = 42,
    model_name: str | None = "isolation_forest_aml",
) -> DataFrame:
    """Fit the payment forest on the standardised features and score every row.

    The scored rows are stored before calibration, with the columns that tiers are made from.
    """
    table = payment_feature_table(enriched, payment_format)
    forest = iforest.fit_isolation_forest(table, Z_PAYMENT, feat.PAYMENT_KEY, n_trees, sample_size, seed)
    if model_name:
        save_forest(table.sparkSession, forest, model_name)
    scored = iforest.score_isolation_forest(table, forest)
    return store_rows(scored.select(*[c for c in scoring.PAYMENT_TIER_COLUMNS if c in scored.columns]))


def isolation_forest_aml(spark: SparkSession, root: str) -> DataFrame:
    scored = score_payments(enrich_for_scoring(spark, root))
    return scored.select("txn_time", "from_bank", "account_id", "amount", "raw_score")


def detect_aml(
    enriched: DataFrame,
    contamination: float = 0.013,
    payment_format: str | None = None,
    sample: bool = False,
    seed: int = 42,
) -> DataFrame:
    """Score every payment (or a labelled sample), tier it and keep HIGH and MEDIUM."""
    scoring.check_contamination(contamination)
    if sample:
        enriched = sampling.sample_fraction(enriched, feat.PAYMENT_KEY, seed=seed)
    scored = score_payments(enriched, payment_format, seed=seed)
    return scoring.alerts_only(scoring.tier_payments(scored, contamination))


def detect_aml_alerts(spark: SparkSession, root: str) -> DataFrame:
    txns = reused_silver(spark, root)
    return detect_aml(enriched_payments(txns, silver_account_rows(spark, root)))


def discrepancies(spark: SparkSession, root: str) -> DataFrame:
    return bal.balance_discrepancy_summary(silver_balance_rows(spark, root))


def balance_feature_table(discrepant: DataFrame, txn_type: str | None = None) -> DataFrame:
    table = feat.standardize(store_rows(feat.balance_features(discrepant, txn_type)), feat.BALANCE_FEATURES)
    n = table.count()
    if n < MIN_BALANCE_ROWS:
        raise ValueError(f"balance detector needs at least {MIN_BALANCE_ROWS} rows, got {n}")
    return table


def score_balance(
    discrepant: DataFrame, txn_type: str | None = None, n_trees: int = 100, sample_size: int = 256, seed: int = 42
) -> DataFrame:
    table = balance_feature_table(discrepant, txn_type)
    forest = iforest.fit_isolation_forest(table, Z_BALANCE, DISCREPANCY_KEY, n_trees, sample_size, seed)
    save_forest(table.sparkSession, forest, "isolation_forest_balance")
    return store_rows(iforest.score_isolation_forest(table, forest))


def isolation_forest_balance(spark: SparkSession, root: str) -> DataFrame:
    scored = score_balance(discrepancies(spark, root))
    return scored.select(
        "account_id", "type", "amount", "balance_gap", "gap_ratio", "dest_drain", "is_transfer", "is_fraud", "raw_score"
    )


def detect_balance(
    discrepant: DataFrame, contamination: float = 0.013, txn_type: str | None = None, sample: bool = False, seed: int = 42
) -> DataFrame:
    """Score discrepant transfers, apply the quantile vote, log the figures of all tiers, keep HIGH and MEDIUM."""
    if sample:
        discrepant = sampling.sample_fixed(discrepant, seed=seed)
    tiered = scoring.tier_balance(score_balance(discrepant, txn_type, seed=seed), contamination)
    log.info("balance detection: %s", tier_summary(tiered).first().asDict())
    return scoring.alerts_only(tiered)


def detect_balance_alerts(spark: SparkSession, root: str) -> DataFrame:
    return detect_balance(discrepancies(spark, root))


def sample_fixed(spark: SparkSession, root: str) -> DataFrame:
    return sampling.sample_fixed(discrepancies(spark, root), n=50_000, seed=42)


def sample_fraction(spark: SparkSession, root: str) -> DataFrame:
    enriched = enrich_for_scoring(spark, root)
    return sampling.sample_fraction(enriched, feat.PAYMENT_KEY).select(
        "txn_time", "from_bank", "account_id", "amount", "to_bank", "payment_format", "is_fraud"
    )


def approx_quantile_vote_rules(spark: SparkSession, root: str, accuracy: int = 1_000) -> DataFrame:
    """The two-of-three vote with approximate 75th percentiles (rank error at most 1/accuracy)."""
    d = feat.balance_features(discrepancies(spark, root))
    qs = d.agg(
        F.percentile_approx("amount", 0.75, accuracy).alias("amount_q75"),
        F.percentile_approx("balance_gap", 0.75, accuracy).alias("gap_q75"),
        F.percentile_approx("gap_ratio", 0.75, accuracy).alias("ratio_q75"),
    )
    votes = (
        F.coalesce((F.col("amount") >= F.col("amount_q75")).cast("int"), F.lit(0))
        + F.coalesce((F.col("balance_gap") >= F.col("gap_q75")).cast("int"), F.lit(0))
        + F.coalesce((F.col("gap_ratio") >= F.col("ratio_q75")).cast("int"), F.lit(0))
    )
    return d.crossJoin(F.broadcast(qs)).select(
        "account_id", "type", "amount", "balance_gap", "gap_ratio", "amount_q75", "gap_q75", "ratio_q75",
        (votes >= 2).cast("int").alias("rule_flag"),
    )


def record_risk_findings(spark: SparkSession, root: str, alerts: DataFrame, txns: DataFrame) -> DataFrame:
    """Store payment alerts as the findings of the newest payments snapshot, with the market stress of their days.

    `txns` are the silver payments that the alerts were found in.
    """
    run_date = tables.read(spark, root, "payments").select(F.max("load_date")).first()[0]
    found = risk_findings(alerts, marts.transaction_market_context(txns, silver_price_rows(spark, root)))
    return record_findings(found, f"{source_dir(spark, root)}/risk_findings", run_date)
