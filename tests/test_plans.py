"""Plan shapes that matter at scale: pushdown, pruning, broadcasts and per-group limits."""

import contextlib
import io as text_io

from moneytrail.plans import gold, investigation
from tests.conftest import data_root


def _plan(df) -> str:
    buffer = text_io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def test_daily_summary_pushes_filters_and_prunes_columns(spark):
    plan = _plan(gold.daily_transaction_summary(spark, data_root("sf0.01")))
    assert "GreaterThan(amount_paid,0.0)" in plan
    payment_scans = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "amount_paid" in line]
    assert payment_scans and all("ingestion_timestamp" not in line for line in payment_scans)
    assert "BroadcastHashJoin" in plan


def test_history_limits_each_account_before_the_shuffle(spark):
    plan = _plan(investigation.account_history(spark, data_root("sf0.01")))
    assert "WindowGroupLimit" in plan
