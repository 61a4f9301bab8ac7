"""The order of rows within a day, against all permutations of small days and a planted long one."""

from __future__ import annotations

import random
from datetime import date
from decimal import Decimal
from itertools import permutations

import pytest

from ledgerlake.operators import day_order
from ledgerlake.operators.day_order import order_within_days
from ledgerlake.plans.ledger import ledger_row_order

SCHEMA = "trans_id long, account_id long, date date, type string, amount decimal(18,2), balance decimal(18,2)"


def row(trans_id: int, account: int, start: int, end: int) -> tuple:
    kind = "credit" if end >= start else "debit"
    return trans_id, account, date(2020, 1, 1), kind, Decimal(abs(end - start)), Decimal(end)


def by_permutation(steps: list[tuple]) -> tuple[str, list[int] | None, object]:
    """orders, the row numbers in order, and the closing balance of (start, end) steps."""
    valid = [p for p in permutations(range(len(steps))) if all(steps[a][1] == steps[b][0] for a, b in zip(p, p[1:], strict=False))]
    ends = {steps[p[-1]][1] for p in valid}
    return ("none" if not valid else "one" if len(valid) == 1 else "several",
            list(valid[0]) if len(valid) == 1 else None, ends.pop() if len(ends) == 1 else None)


def days_of(found) -> dict:
    days: dict = {}
    for r in found.collect():
        days.setdefault((r.account_id, r.date), []).append(r)
    return days


@pytest.mark.parametrize("at_once", [0, day_order.ROWS_AT_ONCE])
def test_small_days_equal_all_permutations(spark, at_once, monkeypatch):
    monkeypatch.setattr(day_order, "ROWS_AT_ONCE", at_once)
    rng = random.Random(5)
    accounts = []
    for i in range(500):
        n, balances = rng.randint(1, 6), rng.randint(1, 5)
        at = [rng.randrange(balances) for _ in range(n + 1)]
        # Half of the days are walks, the others mostly have a gap.
        accounts.append([(a, b) for a, b in zip(at, at[1:], strict=False)] if i % 2 else
                        [(rng.randrange(balances), rng.randrange(balances)) for _ in range(n)])
        rng.shuffle(accounts[-1])
    rows = [row(10 * a + k, a, *step) for a, steps in enumerate(accounts) for k, step in enumerate(steps)]
    found = days_of(order_within_days(spark.createDataFrame(rows, SCHEMA)))
    seen = set()
    for (a, _), got in found.items():
        orders, order, closing = by_permutation(accounts[a])
        seen.add(orders)
        assert {r.orders for r in got} == {orders}, accounts[a]
        assert {r.closing_balance for r in got} == {closing}, accounts[a]
        places = {r.trans_id - 10 * a: r.position for r in got}
        assert places == {k: order.index(k) + 1 if order else None for k in places}, accounts[a]
    assert seen == {"one", "several", "none"} and len(found) == len(accounts)


def test_a_busy_day_is_put_in_order(spark):
    # A made-up day that leaves every fourth balance for two others and returns to it once.
    at = [v for k in range(0, 4000, 4) for v in (k, k + 1, k + 2, k)]
    ids = list(range(len(at) - 1))
    random.Random(1).shuffle(ids)
    found = order_within_days(spark.createDataFrame([row(ids[k], 1, a, b) for k, (a, b) in enumerate(zip(at, at[1:], strict=False))], SCHEMA)).collect()
    assert {r.orders for r in found} == {"one"}
    assert {r.trans_id: r.position for r in found} == {ids[k]: k + 1 for k in range(len(ids))}


def test_days_of_the_ledger(spark, odd_dir):
    found = ledger_row_order(spark, odd_dir)
    assert found.count() == found.select("trans_id").distinct().count() > 0
    assert spark.createDataFrame([], SCHEMA).count() == order_within_days(spark.createDataFrame([], SCHEMA)).count()
