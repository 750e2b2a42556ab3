"""Trails, networks and split payments against plain searches over all payments."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from moneytrail.operators import trails
from moneytrail.plans import silver
from moneytrail.plans import trails as jobs
from moneytrail.sources.catalog import store_rows_by
from tests.compare import assert_same_rows
from tests.conftest import data_root

START = dt.datetime(2022, 9, 1)
TXN = "timestamp timestamp_ntz, from_bank int, account string, amount_paid double, to_bank int, account_1 string, is_laundering int"


def invented(draw, n, n_accounts, days, share=0.03):
    """Made-up payments (time, bank, sender, amount, bank, receiver, label); account 0 sends a third of them."""
    out = []
    for i in range(n):
        sender = 0 if draw.random() < 0.3 else draw.randrange(n_accounts)
        out.append((START + dt.timedelta(minutes=draw.randrange(days * 1440)), 1, f"A{sender}", 1.0 + i, 2, f"A{draw.randrange(n_accounts)}", int(draw.random() < share)))
    return out


def depths(rows, hours=24):
    """Trail depths by comparing every payment with every other, round by round."""
    found = {i: 0 for i, r in enumerate(rows) if r[6] == 1}
    frontier, depth = list(found), 0
    arrivals = defaultdict(list)
    for i, r in enumerate(rows):
        arrivals[r[2]].append(i)
    while frontier:
        depth += 1
        fresh = set()
        for p in frontier:
            for q in arrivals[rows[p][5]]:
                if q not in found and dt.timedelta(0) < rows[q][0] - rows[p][0] <= dt.timedelta(hours=hours):
                    fresh.add(q)
        found |= dict.fromkeys(fresh, depth)
        frontier = list(fresh)
    return {(*rows[i][:4],): d for i, d in found.items()}


def traced(df):
    return {(r.txn_time, r.from_bank, r.account_id, r.amount): r.trail_depth for r in df.collect()}


def test_trails_of_any_depth(spark):
    at = [START + dt.timedelta(hours=h) for h in range(80)]
    chain = [(at[h], 1, f"C{h}", 1.0, 2, f"C{h + 1}", int(h == 0)) for h in range(12)]
    edges = [
        (at[0], 1, "X", 1.0, 2, "Y", 1), (at[0], 1, "Y", 2.0, 2, "Z", 0), (at[24], 1, "Y", 3.0, 2, "Z", 0),
        (at[24] + dt.timedelta(minutes=1), 1, "Y", 4.0, 2, "Z", 0), (at[2], 1, "Z", 5.0, 2, "W", 0), (at[25], 1, "Z", 6.0, 2, "Y", 0), (at[26], 1, "Y", 7.0, 2, "Y", 0),
    ]
    for rows in (chain + edges, invented(random.Random(1), 600, 60, 6), invented(random.Random(2), 400, 200, 20, 0.05)):
        assert traced(trails.trace_laundered_funds(spark.createDataFrame(rows, TXN))) == depths(rows)
    assert depths(chain + edges)[(at[11], 1, "C11", 1.0)] == 11
    assert trails.trace_laundered_funds(spark.createDataFrame(edges[1:], TXN)).count() == 0


def networks(payments, owned):
    near = defaultdict(set)
    for _, _, a, _, _, b, label in payments:
        if label:
            near[a].add(b)
            near[b].add(a)
    by_owner = defaultdict(list)
    for account, entity in owned:
        by_owner[entity].append(account)
    for members in by_owner.values():
        for a in members:
            near[a].update(members)
    out, seen = {}, set()
    for start in {r[2] for r in payments if r[6]}:
        if start in seen:
            continue
        members, waiting = {start}, [start]
        while waiting:
            for b in near[waiting.pop()] - members:
                members.add(b)
                waiting.append(b)
        seen |= members
        own = [r for r in payments if r[6] and r[2] in members]
        figures = (min(members), len(members), len(own), pytest.approx(sum(r[3] for r in own)), min(r[0] for r in own), max(r[0] for r in own))
        out |= {m: figures for m in members}
    return out


def test_networks_of_chains_and_owners(spark):
    draw = random.Random(3)
    payments = invented(draw, 300, 150, 9, 0.15) + [(START, 1, "SELF", 5.0, 1, "SELF", 1)] + [(START, 1, f"L{i:02}", 1.0, 1, f"L{i + 1:02}", 1) for i in range(30)]
    owned = [(f"A{i}", f"E{draw.randrange(60)}") for i in range(120)] + [("L05", "E_OUT"), ("UNPAID", "E_OUT"), ("ALONE", "E_ALONE")]
    found = trails.laundering_networks(spark.createDataFrame(payments, TXN), spark.createDataFrame(owned, "account_number string, entity_id string"))
    assert {r.account_id: tuple(r)[1:] for r in found.collect()} == networks(payments, owned)


def splits(rows, threshold=10_000, least=3):
    by_account = defaultdict(list)
    for r in rows:
        if r[3] < threshold:
            by_account[r[2]].append(r)
    out = {}
    for account, own in by_account.items():
        hits = []
        for r in own:
            near = [x[3] for x in own if dt.timedelta(0) <= r[0] - x[0] < dt.timedelta(hours=24)]
            if len(near) >= least and round(sum(near), 2) >= threshold:
                hits.append((len(near), round(sum(near), 2), r[0]))
        if hits:
            out[account] = (len(hits), max(h[0] for h in hits), pytest.approx(max(h[1] for h in hits)), min(h[2] for h in hits), max(h[2] for h in hits))
    return out


def test_split_payments(spark):
    def at(hours, minutes=0):
        return START + dt.timedelta(hours=hours, minutes=minutes)

    rows = [(at(10), 1, "SAME_MINUTE", a, 2, "R", 0) for a in (3000.0, 3000.0, 4000.0)]
    rows += [(at(h), 1, "DAY_APART", 5000.0, 2, "R", 0) for h in (1, 12, 25)] + [(at(h, m), 1, "JUST_WITHIN", 3333.34, 2, "R", 0) for h, m in ((1, 1), (12, 0), (25, 0))]
    rows += [(at(h), 1, "LARGE_BETWEEN", a, 2, "R", 0) for h, a in ((1, 4000.0), (2, 10000.0), (3, 4000.0), (4, 4000.0))]
    rows += [(t, 1, a, 40 * x, 2, b, label) for t, _, a, x, _, b, label in invented(random.Random(4), 500, 20, 5)]
    found = trails.structuring_accounts(spark.createDataFrame(rows, TXN))
    result = {r.account_id: tuple(r)[1:] for r in found.collect()}
    assert result == splits(rows)
    assert {"SAME_MINUTE", "JUST_WITHIN", "LARGE_BETWEEN"} <= set(result) and "DAY_APART" not in result


def test_jobs_over_landed_tables(spark):
    root = data_root("sf0.001")
    cols = [c.split()[0] for c in TXN.split(", ")]
    rows = [tuple(r) for r in silver.silver_transaction_rows(spark, root).select(*cols).collect()]
    owned = [tuple(r) for r in silver.silver_account_rows(spark, root).select("account_number", "entity_id").collect()]
    assert traced(jobs.trace_laundered_funds(spark, root)) == depths(rows)
    assert {r.account_id: tuple(r)[1:] for r in jobs.laundering_networks(spark, root).collect()} == networks(rows, owned)
    assert {r.account_id: tuple(r)[1:] for r in jobs.structuring_accounts(spark, root).collect()} == splits(rows)


FULL = f"{TXN}, payment_currency string, receiving_currency string"


def returns(rows, owned, hours=72):
    """Round trips by comparing every payment with every other."""
    owners = dict(owned)

    def owner(account):
        return (True, owners[account]) if account in owners else (False, account)

    sent = defaultdict(list)
    for r in rows:
        sent[r[2]].append(r)
    out = {}
    for p in rows:
        if owner(p[2]) == owner(p[5]):
            continue
        back = [r for r in sent[p[5]] if owner(r[5]) == owner(p[2]) and dt.timedelta(0) < r[0] - p[0] <= dt.timedelta(hours=hours)]
        if back:
            r = min(back, key=lambda r: (r[0], r[1], r[3]))
            out[p[0], p[1], p[2], p[3]] = p[5], len(back), r[0], r[5], r[3], None if None in (r[8], p[7]) else r[8] != p[7]
    return out


def returned(df):
    return {tuple(r)[:4]: tuple(r)[4:] for r in df.collect()}


def test_round_trips(spark):
    draw = random.Random(5)
    currencies = ["US Dollar", "Euro", None]
    rows = [(*r, draw.choice(currencies), draw.choice(currencies)) for r in invented(draw, 700, 12, 12)]
    at = [START + dt.timedelta(hours=h) for h in range(80)]
    rows += [(t, bank, a, x, 2, b, 0, "Euro", "Euro") for t, bank, a, x, b in [(at[0], 1, "P", 1.0, "Q"), (at[72], 2, "Q", 3.0, "P2"), (at[72], 1, "Q", 2.0, "P"), (at[0], 1, "Q", 4.0, "P"), (at[73], 1, "Q", 5.0, "P")]]
    owned = [(f"A{i}", f"E{i % 5}") for i in range(9)] + [("P", "OWN"), ("P2", "OWN"), ("Z", "A10")]
    found = returned(trails.round_trips(spark.createDataFrame(rows, FULL), spark.createDataFrame(owned, "account_number string, entity_id string")))
    assert found == returns(rows, owned)
    assert found[at[0], 1, "P", 1.0] == ("Q", 2, at[72], "P", 2.0, False)


def test_watch_lists_and_round_trips_over_landed_tables(spark):
    root = data_root("sf0.001")
    assert_same_rows(jobs.screen_watch_lists(spark, root), root, jobs.SCREEN_WATCH_LISTS_SQL)
    cols = [c.split()[0] for c in FULL.split(", ")]
    rows = [tuple(r) for r in silver.silver_transaction_rows(spark, root).select(*cols).collect()]
    owned = [tuple(r) for r in silver.silver_account_rows(spark, root).select("account_number", "entity_id").collect()]
    assert returned(jobs.round_trips(spark, root)) == returns(rows, owned)


def test_rows_dealt_by_their_keys_are_not_shuffled_again(spark):
    rows = store_rows_by(spark.range(100).select((F.col("id") % 7).alias("account"), (F.col("id") % 3).alias("slot"), "id"), ["account", "slot"])
    found = rows.groupBy("account", "slot").count()
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 21 and rows.count() == 100
