"""Access to the landed input tables under a root folder.

Every raw table is stored as `<root>/<name>.parquet`.  Paths are always passed
in by the caller; nothing here knows where the data lives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_TABLES = (
    "payments",
    "bank_accounts",
    "price_bars",
    "balance_transfers",
    "watch_banks",
    "watch_accounts",
    "processed_loads",
    "queue_history",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


def newest_snapshot(df: DataFrame, date_col: str = "load_date") -> DataFrame:
    """Rows of the greatest load date only.

    Every load date holds a full copy of its source, so only the newest is
    current.  The maximum is a scalar subquery, so the plan stays lazy and, on a
    date-partitioned layout, the scan prunes to one partition at run time.
    """
    newest = df.select(F.max(date_col)).scalar()
    return df.where(F.col(date_col) == newest)
