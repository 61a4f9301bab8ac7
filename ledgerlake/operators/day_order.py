"""The order of an account's ledger rows within a day, recovered from their balances.

A row leads from the balance that it starts from to the balance that it leaves.  An
order of a day's rows is a walk over these balances that takes every row once.  Such
a walk exists if the rows hang together and every balance is left as often as it is
reached, but for the day's first and last.  It is the only one if no two balances are
met twice in turns (a, b, a, b): the rows between could then change places.

Nearly all days have a few rows, and each of these is walked by itself.  For days with
more than ``ROWS_AT_ONCE`` rows no step needs them together: balances are counted by
account, day and value; rows are chained balance by balance, and their places come from
following the chain in doubling strides.  A day with a large part of all rows is spread
like any other rows.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.ledger import start_balance
from ledgerlake.operators.components import components
from ledgerlake.session import stored

DAY = ["account_id", "date"]
# Running sums within a day are taken over so many places at a time.
PLACES_PER_BLOCK = 100_000
# Days up to this size are walked whole, by one task.
ROWS_AT_ONCE = 10_000


def day_shapes(rows: DataFrame) -> DataFrame:
    """Per day: n rows, ``orders`` as far as counts tell, ``first`` and ``last`` balance, and ``closing``.

    ``orders`` is null where there is an order, but only a search can tell whether it is the only one.
    """
    ends = rows.select(*DAY, "trans_id", F.inline(F.array(
        F.struct(F.col("source").alias("value"), F.lit(1).alias("leaves")),
        F.struct(F.col("target").alias("value"), F.lit(0).alias("leaves")))))
    met = stored(ends.groupBy(*DAY, "value").agg(
        F.min("trans_id").alias("least"), F.sum("leaves").alias("left"),
        F.sum(1 - F.col("leaves")).alias("reached")), "day-balances")
    surplus = F.col("left") - F.col("reached")
    days = met.groupBy(*DAY).agg(
        F.sum("left").alias("n"), F.min("least").alias("least"), F.count(F.lit(1)).alias("balances"),
        F.sum(F.abs(surplus)).alias("uneven"), F.max(F.greatest("left", "reached")).alias("most"),
        F.max(F.when(surplus > 0, F.col("value"))).alias("first"),
        F.max(F.when(surplus < 0, F.col("value"))).alias("last"), F.max("value").alias("any"))
    days = stored(days, "days")
    possible = days.where("n > 1 and uneven <= 2").select(*DAY)
    links = ends.join(possible, DAY, "left_semi").join(met, [*DAY, "value"]).select("trans_id", "least")
    # Rows hang together if all but one of a day's rows have a smaller row that they lead to.
    apart = (components(links).join(rows.select(*DAY, F.col("trans_id").alias("node")), "node")
             .groupBy(*DAY).agg(F.count(F.lit(1)).alias("joined")))
    whole = F.coalesce("joined", F.lit(0)) == F.col("n") - 1
    orders = (F.when(F.col("n") == 1, "one").when((F.col("uneven") > 2) | ~whole, "none")
              .when((F.col("uneven") == 0) | (F.col("most") > 2), "several"))
    # A round trip can begin, and so end, at each of its balances.
    closing = F.when(F.col("uneven") == 2, F.col("last")).when(F.col("balances") == 1, F.col("any"))
    return stored(days.join(apart, DAY, "left").withColumn("orders", orders).select(
        *DAY, "n", "least", "first", "last", "orders", F.when(~F.col("orders").eqNullSafe("none"), closing).alias("closing")), "day-shapes")


def chained(edges: DataFrame) -> DataFrame:
    """(edge, next) so that each day's edges form one ring, if its balances allow it.

    A balance met twice has two ways to go on.  Any choice gives rings; where the two arrivals
    lie on different rings, the other choice joins these.
    """
    value = F.inline(F.array(F.struct(F.col("target").alias("value"), F.col("edge").alias("arrives"), F.lit(None).cast("long").alias("leaves")),
                             F.struct(F.col("source").alias("value"), F.lit(None).cast("long").alias("arrives"), F.col("edge").alias("leaves"))))
    # At most two of each, as days with busier balances are settled already.
    turns = stored(edges.select(*DAY, value).groupBy(*DAY, "value").agg(
        F.sort_array(F.collect_list("arrives")).alias("arrives"), F.sort_array(F.collect_list("leaves")).alias("leaves")), "turns")
    rings = components(turns.select(F.inline(F.arrays_zip("arrives", "leaves"))))
    for i in (0, 1):
        turns = turns.withColumn("node", F.get("arrives", F.lit(i))).join(rings, "node", "left").select(
            *turns.columns, F.coalesce("root", "node").alias(f"ring_{i}"))
    joins = F.col("ring_0") != F.col("ring_1")
    onward = F.when(joins, F.reverse("leaves")).otherwise(F.col("leaves"))
    return turns.select(F.inline(F.arrays_zip(F.col("arrives").alias("edge"), onward.alias("next"))))


def running_total(rows: DataFrame, change: str) -> DataFrame:
    """``rows`` with ``total``, the sum of ``change`` up to each ``place`` of the day, block by block."""
    rows = rows.withColumn("block", F.floor(F.col("place") / PLACES_PER_BLOCK))
    before = rows.groupBy(*DAY, "block").agg(F.sum(change).alias("sum")).select(*DAY, "block", (F.sum("sum").over(
        Window.partitionBy(*DAY).orderBy("block")) - F.col("sum")).alias("before"))
    within = F.sum(change).over(Window.partitionBy(*DAY, "block").orderBy("place"))
    return rows.withColumn("within", within).join(before, [*DAY, "block"]).withColumn("total", F.col("before") + F.col("within"))


def searched(rows: DataFrame, days: DataFrame) -> DataFrame:
    """(trans_id, position) of the rows of ``days`` that have a single order."""
    rows = rows.join(days.select(*DAY, "n"), DAY)
    # An edge back from the day's last balance to its first closes the ring; its number is odd.
    back = days.select(*DAY, "n", (F.col("least") * 2 + 1).alias("edge"), F.col("last").alias("source"), F.col("first").alias("target"))
    edges = stored(rows.select(*DAY, "n", (F.col("trans_id") * 2).alias("edge"), "source", "target").unionByName(back), "edges")
    longest = edges.agg(F.max("n")).first()[0]
    if longest is None:
        return rows.select("trans_id", F.lit(None).cast("long").alias("position"))
    odd = F.pmod("next", F.lit(2)) == 1
    chain = stored(chained(edges).where(F.pmod("edge", F.lit(2)) == 0).select(
        "edge", F.when(~odd, F.col("next")).alias("next"), F.lit(1).cast("long").alias("steps")), "chain")
    for _ in range(int(longest).bit_length()):
        onward = chain.select(F.col("edge").alias("next"), F.col("next").alias("then"), F.col("steps").alias("more"))
        chain = stored(chain.join(onward, "next", "left").select(
            "edge", F.col("then").alias("next"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps")), "chain")
    # Each edge leaves its first balance at a place of the day, from 0; the way back leaves at the end.
    placed = stored(edges.join(chain, "edge", "left").withColumn("place", F.col("n") - F.coalesce("steps", F.lit(0))), "places")
    rest = placed.where("next is not null").select(*DAY)
    twice = placed.join(rest.distinct(), DAY, "left_anti").groupBy(*DAY, "source").agg(
        F.min("place").alias("low"), F.max("place").alias("high")).where("low < high")
    visits = twice.select(*DAY, "source", F.inline(F.array(
        F.struct(F.col("low").alias("place"), F.lit(1).alias("change")), F.struct(F.col("high").alias("place"), F.lit(-1).alias("change")))))
    # Balances opened within a pair must close within it, or some pair ends at another depth than it began.
    depth = F.col("total") + F.when(F.col("change") < 0, 1).otherwise(0)
    crossed = running_total(visits, "change").groupBy(*DAY, "source").agg(
        F.min(depth).alias("low"), F.max(depth).alias("high")).where("low < high").select(*DAY)
    return placed.where(F.pmod("edge", F.lit(2)) == 0).join(rest.unionByName(crossed).distinct(), DAY, "left_anti").select(
        F.shiftright("edge", 1).alias("trans_id"), (F.col("place") + 1).alias("position"))


def spread_orders(rows: DataFrame) -> DataFrame:
    """Orders, positions and closing balances of days of any size, without a day's rows together."""
    days = day_shapes(rows)
    found = stored(searched(rows, days.where("orders is null")), "positions")
    position = F.when(F.col("n") == 1, F.lit(1).cast("long")).otherwise(F.col("position"))
    return rows.join(days, DAY).join(found, "trans_id", "left").select(
        "trans_id", *DAY, F.coalesce("orders", F.when(F.col("position").isNull(), "several").otherwise("one")).alias("orders"),
        position.alias("position"), F.col("closing").alias("closing_balance"))


def walk(steps: list[tuple]) -> tuple[str, list[int] | None, object]:
    """How many orders the (source, target) steps of a day have, each step's place if there is one order, and the last balance."""
    onward, surplus = defaultdict(list), Counter()
    for i, (source, target) in enumerate(steps):
        onward[source].append(i)
        surplus[source] += 1
        surplus[target] -= 1
    uneven = {value: n for value, n in surplus.items() if n}
    if sum(map(abs, uneven.values())) > 2:
        return "none", None, None
    begin = next((value for value, n in uneven.items() if n > 0), steps[0][0])
    # Go on while there is a step to take; what is left out on the way is put in from behind.
    open_, taken = [(begin, None)], []
    while open_:
        ahead = onward[open_[-1][0]]
        if ahead:
            i = ahead.pop()
            open_.append((steps[i][1], i))
        else:
            taken.append(open_.pop())
    if len(taken) <= len(steps):
        return "none", None, None
    taken.reverse()
    if not uneven and len(steps) > 1:
        # A round trip can begin, and so end, at each of its balances.
        return "several", None, begin if len(surplus) == 1 else None
    last, seen, within = taken[-1][0], Counter(value for value, _ in taken), []
    for value, _ in taken:
        if seen[value] == 1:
            continue
        if seen[value] > 2 or (value in within and within[-1] != value):
            return "several", None, last
        if within and within[-1] == value:
            within.pop()
        else:
            within.append(value)
    places = [0] * len(steps)
    for place, (_, i) in enumerate(taken[1:], 1):
        places[i] = place
    return "one", places, last


def walked(rows: DataFrame) -> DataFrame:
    """Like ``spread_orders``, for days that fit in one task."""
    def cents(name: str) -> F.Column:
        return (F.col(name) * 100).cast("long").alias(name)

    days = rows.groupBy(*DAY).agg(F.collect_list(F.struct("trans_id", cents("source"), cents("target"))).alias("steps"))

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = batch["steps"]
            sources, targets = (steps.values.field(k).to_pylist() for k in (1, 2))
            cuts = steps.offsets.to_pylist()
            orders, positions, closing = [], [], []
            for a, b in zip(cuts, cuts[1:], strict=False):
                kind, places, last = walk(list(zip(sources[a:b], targets[a:b], strict=True)))
                orders.append(kind)
                positions.append(places)
                closing.append(last)
            yield pa.record_batch([*(batch[c] for c in DAY), pa.ListArray.from_arrays(steps.offsets, steps.values.field(0)),
                                   pa.array(orders, pa.string()), pa.array(positions, pa.list_(pa.int64())), pa.array(closing, pa.int64())],
                                  names=[*DAY, "ids", "orders", "positions", "closing"])

    found = days.mapInArrow(order, "account_id long, date date, ids array<long>, orders string, positions array<long>, closing long")
    balance = (F.col("closing").cast("decimal(20,0)") / 100).cast("decimal(18,2)")
    return found.select(*DAY, "orders", balance.alias("closing_balance"), F.posexplode("ids").alias("at", "trans_id"), "positions").select(
        "trans_id", *DAY, "orders", F.get("positions", F.col("at")).alias("position"), "closing_balance")


def order_within_days(ledger: DataFrame) -> DataFrame:
    """Each row's place in its day, if the balances leave only one order, and the day's closing balance.

    ``ledger`` has one row per trans_id.  ``orders`` tells whether a day has one, several or no
    order; the closing balance is given if all orders agree on it.
    """
    source = start_balance(F.col("balance"), F.col("amount"), F.col("type"))
    rows = stored(ledger.select("trans_id", *DAY, source.alias("source"), F.col("balance").alias("target")).repartition(*DAY)
                  .withColumn("rows", F.count(F.lit(1)).over(Window.partitionBy(*DAY))), "day-rows")
    alone = rows.where("rows = 1").select("trans_id", *DAY, F.lit("one").alias("orders"), F.lit(1).cast("long").alias("position"),
                                          F.col("target").alias("closing_balance"))
    found = alone.unionByName(walked(rows.where(F.col("rows").between(2, ROWS_AT_ONCE))))
    busy = rows.where(F.col("rows") > ROWS_AT_ONCE).drop("rows")
    return found if busy.isEmpty() else found.unionByName(spread_orders(busy))
