"""The day-by-day replay of detection against a plain replay of small built rows."""

import datetime as dt
import random

import numpy as np

from moneytrail.operators.backtest import backtest_detection, past_quantiles

SCHEMA = "txn_time timestamp_ntz, from_bank int, to_bank int, amount double, raw_score double, is_cross_currency int, rule1_flag int, is_fraud int"


def payments(n: int) -> list[tuple]:
    """Days of very different sizes, some missing; many equal scores; one busy corridor."""
    draw, start, rows = random.Random(4), dt.datetime(2022, 9, 1), []
    for _ in range(n):
        day = draw.choice([0, 1, 1, 1, 2, 5, 6, 6, 9])
        amount = float(draw.choice([10, 10, 10, 50, draw.randrange(1000)]))
        bank = draw.choice([1, 1, 1, 2, 3])
        rows.append((start + dt.timedelta(days=day, minutes=draw.randrange(1440)), bank, 7, amount, amount * draw.choice([1, 2]), int(draw.random() < 0.2), int(amount > 990), int(draw.random() < 0.02)))
    return rows


def replay(rows: list[tuple]) -> dict:
    out = {}
    for day in sorted({r[0].date() for r in rows})[1:]:
        past, today = [r for r in rows if r[0].date() < day], [r for r in rows if r[0].date() == day]
        cut, mean = np.quantile([r[4] for r in past], 0.987), sum(r[3] for r in past) / len(past)
        hot = set()
        for pair in {(r[1], r[2]) for r in past}:
            labels = [r[7] for r in past if (r[1], r[2]) == pair]
            if len(labels) > 100 and sum(labels) * 100 > len(labels) * 0.5:
                hot.add(pair)
        flags = [(r[4] > cut, r[6] == 1 or (r[5] == 1 and r[3] > mean) or (r[1], r[2]) in hot, r[7]) for r in today]
        high, medium = sum(m and u for m, u, _ in flags), sum(m != u for m, u, _ in flags)
        hits, fraud = sum(f for m, u, f in flags if m or u), sum(r[7] for r in today)
        shares = [hits * 100 / n if n else None for n in (high + medium, fraud)]
        out[day] = (len(today), fraud, round(float(cut), 6), high, medium, hits, *shares)
    return out


def found(df) -> dict:
    return {r[0]: (*r[1:3], round(r[3], 6), *r[4:]) for r in df.collect()}


def test_replay_equals_one_judgement_per_day(spark):
    rows = payments(1500)
    assert found(backtest_detection(spark.createDataFrame(rows, SCHEMA))) == replay(rows)


def test_later_payments_change_no_earlier_day(spark):
    rows = payments(600)
    early = [r for r in rows if r[0] < dt.datetime(2022, 9, 7)]
    whole = found(backtest_detection(spark.createDataFrame(rows, SCHEMA)))
    part = found(backtest_detection(spark.createDataFrame(early, SCHEMA)))
    assert part and part.items() <= whole.items()


def test_one_day_or_no_payments_give_no_rows(spark):
    one = spark.createDataFrame([r for r in payments(50) if r[0] < dt.datetime(2022, 9, 2)], SCHEMA)
    assert backtest_detection(one).count() == backtest_detection(one.limit(0)).count() == 0


def test_splitting_ranges_does_not_change_quantiles(spark):
    draw = random.Random(8)
    rows = [(draw.randrange(6), draw.choice([5.0, draw.random() * 100, draw.gauss(0, 1e6)])) for _ in range(8000)] + [(3, None), (2, float("nan"))]
    values = spark.createDataFrame(rows, "day int, value double")
    past = {d: np.quantile([v for e, v in rows if e < d and v is not None and v == v], 0.9) for d in range(1, 6)}
    for few in (0, 10**9):
        cuts = dict(past_quantiles(values, 0.9, few).collect())
        assert cuts.keys() == past.keys()
        assert all(abs(cuts[d] - past[d]) <= 1e-9 * abs(past[d]) for d in past)
