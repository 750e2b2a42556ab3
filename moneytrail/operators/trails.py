"""Movements of money through several payments: trails, networks, splitting, round trips.

Times are compared as whole seconds.  Where a rule looks back over a time
window, payments are dealt by account and by time slots as long as the window,
and only what the next slot can still see is carried over, so a sender with a
tenth of all payments is spread over as many tasks as there are slots.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moneytrail.functions.exprs import MONEY
from moneytrail.operators.graph import connected_components
from moneytrail.sources.catalog import ensure_checkpoint_dir, store_rows, store_rows_by

HOUR = 3600


def seconds(time: str) -> Column:
    """Zone-less timestamp as seconds since 1970."""
    t = F.col(time)
    return F.date_diff(t, F.lit("1970-01-01")).cast("long") * 86400 + F.hour(t) * HOUR + F.minute(t) * 60 + F.second(t).cast("long")


def _slot(window: int, at: str = "at") -> Column:
    return F.floor(F.col(at) / window)


def _openings(arrivals: DataFrame, window: int) -> DataFrame:
    """When money that reached `account` at `at` may leave it, per time slot as long as the window.

    In the slot of an arrival every later payment is near enough, so the
    earliest arrival tells: payments after `after` follow.  In the next slot the
    latest arrival tells: payments up to `until` follow.
    """
    none = F.lit(None).cast("long")
    own = arrivals.select("account", _slot(window).alias("slot"), F.col("at").alias("after"), none.alias("until"))
    following = arrivals.select("account", (_slot(window) + 1).alias("slot"), none.alias("after"), (F.col("at") + window).alias("until"))
    return own.unionByName(following).groupBy("account", "slot").agg(F.min("after").alias("after"), F.max("until").alias("until"))


def _is_open(after: Column, until: Column) -> Column:
    return F.coalesce(F.col("at") > after, F.lit(False)) | F.coalesce(F.col("at") <= until, F.lit(False))


def trace_laundered_funds(txns: DataFrame, window_hours: int = 24) -> DataFrame:
    """Payments that may carry laundered money, with the number of steps from a laundering payment.

    Steps are searched in rounds, each from the payments found in the round
    before.  A round never joins pairs of payments: it keeps, per account and
    time slot, from when and until when money on the trail may leave, and looks
    only at slots that it opened wider than all earlier rounds.  The search ends when
    a round opens nothing, at whatever depth that is.  Payments are dealt by account
    and slot once, so no round shuffles them again.
    """
    spark, window = txns.sparkSession, window_hours * HOUR
    columns = ["timestamp", "from_bank", "account", "amount_paid", "to_bank", "account_1", (F.col("is_laundering") == 1).alias("known")]
    dealt = txns.select(*columns, F.floor(seconds("timestamp") / window).alias("slot"))
    payments = store_rows_by(dealt, ["account", "slot"]).withColumn("at", seconds("timestamp"))
    moves = payments.select("account", "account_1", "at", "slot", "known")
    folder = f"{ensure_checkpoint_dir(spark)}/trail-{uuid.uuid4()}"
    openings = _openings(moves.where("known").select(F.col("account_1").alias("account"), "at"), window)
    fields = "account string, slot long, after long, until long, was_after long, was_until long, depth int"
    openings.select("*", *(F.lit(None).cast("long").alias(c) for c in ("was_after", "was_until"))).write.parquet(f"{folder}/depth=1")
    depth = 1
    while True:
        found = spark.read.schema(fields).parquet(folder)
        newest = found.where(F.col("depth") == depth)
        if newest.isEmpty():
            break
        followers = moves.where(~F.col("known")).join(newest.drop("depth"), ["account", "slot"])
        fresh = followers.where(_is_open(F.col("after"), F.col("until")) & ~_is_open(F.col("was_after"), F.col("was_until")))
        # Stored, so that a round with few openings looks up only their former values, without a shuffle of all.
        openings = store_rows(_openings(fresh.select(F.col("account_1").alias("account"), "at"), window))
        former = found.join(openings.select("account", "slot"), ["account", "slot"], "left_semi")
        before = former.groupBy("account", "slot").agg(F.min("after").alias("was_after"), F.max("until").alias("was_until"))
        wider = F.coalesce(F.col("after") < F.coalesce("was_after", F.col("after") + 1), F.lit(False)) | F.coalesce(F.col("until") > F.coalesce("was_until", F.col("until") - 1), F.lit(False))
        depth += 1
        changed = openings.join(before, ["account", "slot"], "left").where(wider)
        changed.select("account", "slot", F.least("after", "was_after").alias("after"), F.greatest("until", "was_until").alias("until"), "was_after", "was_until").write.parquet(f"{folder}/depth={depth}")

    # One row per account and slot, so the payments are joined once, whatever the number of rounds.
    steps = found.groupBy("account", "slot").agg(F.collect_list(F.struct("depth", "after", "until")).alias("steps"))
    rows = payments.join(steps, ["account", "slot"], "left")
    follows = F.array_min(F.transform(F.filter("steps", lambda s: _is_open(s["after"], s["until"])), lambda s: s["depth"]))
    depths = rows.withColumn("trail_depth", F.when(F.col("known"), 0).otherwise(follows).cast("int"))
    return depths.where(F.col("trail_depth").isNotNull()).select(
        F.col("timestamp").alias("txn_time"), "from_bank", F.col("account").alias("account_id"), F.col("amount_paid").alias("amount"),
        "to_bank", F.col("account_1").alias("receiver_id"), "trail_depth",
    )


def laundering_networks(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts that laundering payments or a shared owner connect, with the figures of their network.

    Owners tie their accounts to the smallest one, not pair by pair, and only
    owners of an account that takes part in a laundering payment are looked at:
    the others cannot belong to a network.
    """
    paid = store_rows(txns.where(F.col("is_laundering") == 1).select("account", "account_1", "amount_paid", "timestamp"))
    ends = paid.select("account").union(paid.select("account_1")).distinct()
    owned = accounts.select(F.col("account_number").alias("account"), "entity_id")
    owners = owned.join(ends, "account", "left_semi").select("entity_id").distinct()
    owned = store_rows(owned.join(owners, "entity_id", "left_semi"))
    stars = owned.join(owned.groupBy("entity_id").agg(F.min("account").alias("first")), "entity_id")
    links = paid.select(F.col("account").alias("a"), F.col("account_1").alias("b")).union(stars.select("account", "first"))
    roots = connected_components(links)
    members = ends.union(owned.select("account")).distinct().join(roots, F.col("account") == F.col("id"), "left")
    members = store_rows(members.select("account", F.coalesce("root", "account").alias("network_id")))
    sizes = members.groupBy("network_id").agg(F.count("*").alias("account_count"))
    # Payments are summed per sender before the join, so a busy sender is one row there.
    per_sender = paid.groupBy("account").agg(F.count("*").alias("n"), F.sum(F.col("amount_paid").cast(MONEY)).alias("amount"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    totals = per_sender.join(members, "account").groupBy("network_id").agg(
        F.sum("n").alias("payment_count"),
        F.sum("amount").cast("double").alias("total_amount"),
        F.min("first").alias("first_time"),
        F.max("last").alias("last_time"),
    )
    return members.join(sizes.join(totals, "network_id"), "network_id").select(
        F.col("account").alias("account_id"), "network_id", "account_count", "payment_count", "total_amount", "first_time", "last_time"
    )


def structuring_accounts(txns: DataFrame, threshold: float = 10_000, min_payments: int = 3, window_hours: int = 24) -> DataFrame:
    """Senders whose payments below the threshold add up to it within less than the window.

    Payments of one minute share their window, so they are summed first; a
    window then spans at most one row a minute, however busy the sender is.
    """
    window = window_hours * HOUR
    small = txns.where(F.col("amount_paid") < threshold)
    minutes = small.groupBy("account", "timestamp").agg(F.count("*").alias("n"), F.sum(F.col("amount_paid").cast(MONEY)).alias("amount")).withColumn("at", seconds("timestamp"))
    # Each slot also gets the minutes of the slot before, which its windows reach back to.
    dealt = minutes.select("*", F.posexplode(F.array(_slot(window), _slot(window) + 1)).alias("carried", "slot"))
    back = Window.partitionBy("account", "slot").orderBy("at").rangeBetween(1 - window, 0)
    sums = dealt.withColumns({"payments": F.sum("n").over(back), "total": F.round(F.sum("amount").over(back), 2)})
    hits = sums.where((F.col("carried") == 0) & (F.col("payments") >= min_payments) & (F.col("total") >= threshold))
    return hits.groupBy(F.col("account").alias("account_id")).agg(
        F.sum("n").alias("hit_count"),
        F.max("payments").alias("max_window_payments"),
        F.max("total").cast("double").alias("max_window_amount"),
        F.min("timestamp").alias("first_hit"),
        F.max("timestamp").alias("last_hit"),
    )


def round_trips(txns: DataFrame, accounts: DataFrame, window_hours: int = 72) -> DataFrame:
    """Payments whose money returns to their owner through the account that received it.

    Payments and possible returns meet on the account between them and the
    owner.  Returns are summed per minute first and dealt by time slots, so a
    window spans at most one row a minute even where thousands of payments go
    back and forth between the same two parties.
    """
    window = window_hours * HOUR
    owners = accounts.select("account_number", "entity_id")

    def with_owner(df: DataFrame, account: str, name: str) -> DataFrame:
        own = owners.withColumnsRenamed({"account_number": "_number", "entity_id": "_entity"})
        # An account that nobody owns is its own owner, apart from all entities.
        owner = F.struct(F.col("_number").isNotNull().alias("known"), F.coalesce("_entity", account).alias("id"))
        return df.join(own, F.col(account) == F.col("_number"), "left").withColumn(name, owner).drop("_number", "_entity")

    columns = ["timestamp", "from_bank", "account", "amount_paid", "account_1", "payment_currency", "receiving_currency"]
    known = with_owner(with_owner(txns.select(*columns), "account", "owner"), "account_1", "receiver_owner")
    rows = store_rows(known.withColumn("at", seconds("timestamp")))
    outward = rows.where(F.col("owner") != F.col("receiver_owner")).withColumn("via", F.col("account_1"))
    first = F.struct("timestamp", "from_bank", "amount_paid", "account_1", "receiving_currency")
    returns = rows.groupBy(F.col("account").alias("via"), F.col("receiver_owner").alias("owner"), "at").agg(F.count("*").alias("n"), F.min(first).alias("first"))
    left = outward.select("via", "owner", "at").distinct()

    # A payment sees returns of its own slot and of the next one.
    dealt = returns.withColumn("slot", F.explode(F.array(_slot(window), _slot(window) - 1)))
    both = dealt.unionByName(left.withColumn("slot", _slot(window)), allowMissingColumns=True)
    ahead = Window.partitionBy("via", "owner", "slot").orderBy("at").rangeBetween(1, window)
    seen = both.withColumns({"return_count": F.sum("n").over(ahead), "return": F.min("first").over(ahead)})
    found = seen.where(F.col("n").isNull() & (F.col("return_count") > 0)).select("via", "owner", "at", "return_count", "return")
    return outward.join(found, ["via", "owner", "at"]).select(
        F.col("timestamp").alias("txn_time"),
        "from_bank",
        F.col("account").alias("account_id"),
        F.col("amount_paid").alias("amount"),
        F.col("via").alias("via_account"),
        "return_count",
        F.col("return.timestamp").alias("return_time"),
        F.col("return.account_1").alias("return_account_id"),
        F.col("return.amount_paid").alias("return_amount"),
        (F.col("return.receiving_currency") != F.col("payment_currency")).alias("currency_changed"),
    )
