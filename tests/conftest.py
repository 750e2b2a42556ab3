import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

DATA_DIR = os.environ["TEST_DATA_DIR"]
TABLES = ["payments", "bank_accounts", "price_bars", "balance_transfers", "watch_banks", "watch_accounts", "processed_loads"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="moneytrail-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("moneytrail-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="moneytrail-scratch-")


def data_root(name: str) -> str:
    return os.path.join(DATA_DIR, name)
