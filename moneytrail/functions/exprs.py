"""Column expressions shared by the cleaning steps, marts and reports.

Money columns carry at most eight decimals, so sums are taken as exact decimals:
the result is the same whatever the partitioning and half-up rounding of a total
is exact.  Percentages of two counts are rounded half up with integer
arithmetic, which avoids the double rounding of a floating-point ratio.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(28,8)"

# Text of a payment minute as landed: yyyy/MM/dd HH:mm, nothing else.
PAYMENT_MINUTE_PATTERN = r"^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}\z"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_payment_minute(c: str | Column) -> Column:
    """Zone-less timestamp from `yyyy/MM/dd HH:mm` text; NULL for anything else.

    The pattern guard rejects other layouts (day first, dashes, blanks); the
    cast rejects impossible calendar minutes such as 2022/09/31 25:61.  Casting
    to timestamp_ntz keeps the wall-clock minute whatever the session zone.
    """
    text = col_(c)
    iso = F.regexp_replace(text, "/", "-")
    return F.when(text.rlike(PAYMENT_MINUTE_PATTERN), iso.try_cast("timestamp_ntz"))


def money_sum(c: str | Column) -> Column:
    """Exact sum of a money column, returned as double."""
    return F.sum(col_(c).cast(MONEY)).cast("double")


def round_money(c: Column, scale: int = 2) -> Column:
    """Half-up rounding of a money value through its exact decimal form."""
    return F.round(c.cast("decimal(38,6)"), scale).cast("double")


def _whole_quotient(a: Column, b: Column) -> Column:
    """How many times b goes into a, without the rounding of a division that leaves a rest."""
    return F.round((a - a % b) / b).cast("long")


def exact_pct(num: str | Column, den: str | Column, scale: int = 4) -> Column:
    """num * 100 / den rounded half up to `scale` decimals; NULL when den is 0.

    Both inputs are non-negative counts.  The rounding is done on integers:
    floor((2 * num * 100 * 10^scale + den) / (2 * den)).
    """
    n = col_(num).cast("long")
    d = col_(den).cast("long")
    unit = 10**scale
    return F.when(d > 0, (_whole_quotient(n * F.lit(2 * 100 * unit) + d, d * 2) / F.lit(unit)).cast("double"))


def exact_ratio(num: Column, den: Column, scale: int = 4) -> Column:
    """num / den rounded half up for non-negative integer num and positive den."""
    unit = 10**scale
    n, d = num.cast("decimal(30,0)"), den.cast("decimal(30,0)")
    return F.when(den > 0, (_whole_quotient(n * F.lit(2 * unit) + d, d * 2) / F.lit(unit)).cast("double"))


def as_flag(c: str | Column) -> Column:
    """0/1 integer from a boolean or integer flag; NULL becomes 0."""
    v = col_(c)
    return F.coalesce(v.cast("int"), F.lit(0))
