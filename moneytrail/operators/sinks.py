"""File sinks that return what they wrote, read back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Read-side stand-in for a quoted empty string, so it is told apart from NULL.
EMPTY_MARK = "\u0001"

ALERT_CSV_SCHEMA = (
    "txn_time timestamp_ntz, from_bank int, account_id string, amount double, to_bank int, payment_format string, "
    "entity_name string, bank_name string, anomaly_score double, ml_flag int, rule_flag int, "
    "confidence_tier string, score_band string"
)
ALERT_CSV_COLUMNS = [c.strip().split(" ")[0] for c in ALERT_CSV_SCHEMA.split(",")]

CSV_OPTIONS = {
    "header": "true",
    "quoteAll": "false",
    "escape": '"',
    "multiLine": "true",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_alerts_csv(alerts: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with header CSV of the alert columns and read it back typed.

    Text with commas, quotes or line breaks is quoted; an empty field reads
    back as NULL, while an empty string is written as a quoted `""` and stays
    empty.
    """
    alerts.select(*ALERT_CSV_COLUMNS).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    spark = alerts.sparkSession
    back = spark.read.schema(ALERT_CSV_SCHEMA).options(**CSV_OPTIONS).option("emptyValue", EMPTY_MARK).csv(path)
    text = [f.name for f in back.schema.fields if f.dataType.simpleString() == "string"]
    return back.withColumns({c: F.when(F.col(c) == EMPTY_MARK, F.lit("")).otherwise(F.col(c)) for c in text})
