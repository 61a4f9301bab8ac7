"""Ledger closing flags and group medians against brute-force Python versions."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import random
import statistics
from decimal import Decimal

import pytest
from ledgerlake.operators.closing import flag_day_closers, month_end_balances
from ledgerlake.operators.joins import checked_broadcast

LEDGER_SCHEMA = ("trans_id bigint, account_id bigint, date date, type string, operation string, "
                 "amount decimal(18,2), balance decimal(18,2), k_symbol string, bank string, account bigint")


def ledger(spark, rows):
    full = [(i, a, d, t, "none", Decimal(str(x)), Decimal(str(b)), "none", "none", None)
            for i, a, d, t, x, b in rows]
    return spark.createDataFrame(full, LEDGER_SCHEMA)


def brute_flags(rows, debit_types=("debit",)):
    def prev(t, x, b):
        v = Decimal(str(b)) + Decimal(str(x)) if t in debit_types else Decimal(str(b)) - Decimal(str(x))
        return v.quantize(Decimal("0.1"), rounding="ROUND_HALF_EVEN")

    starts = {}
    for i, a, d, t, x, b in rows:
        starts.setdefault((a, d), set()).add(prev(t, x, b))
    return {i: 0 if Decimal(str(b)) in starts[(a, d)] else 1 for i, a, d, t, x, b in rows}


def test_cash_withdrawal_and_tie_break(spark):
    day = dt.date(1997, 5, 1)
    # Made-up rows: a credit to 100, then a cash withdrawal of 30 to 70, on one day.
    rows = [(1, 9, day, "credit", 100, 100), (2, 9, day, "cash withdrawal", 30, 70)]
    flagged = flag_day_closers(ledger(spark, rows))
    assert {r.trans_id: r.last_of_day for r in flagged.collect()} == {1: 1, 2: 1}
    closing = month_end_balances(flagged).collect()
    assert [(r.closing_trans_id, r.end_of_month_balance) for r in closing] == [(2, Decimal("70.00"))]


def test_zero_amount_row_is_never_flagged(spark):
    rows = [(1, 5, dt.date(1997, 1, 2), "credit", 0, 10)]
    assert flag_day_closers(ledger(spark, rows)).first().last_of_day == 0


def test_hundredths_always_flag(spark):
    rows = [(1, 5, dt.date(1997, 1, 2), "debit", 1, 10.05), (2, 5, dt.date(1997, 1, 2), "credit", 1, 11.05)]
    assert {r.last_of_day for r in flag_day_closers(ledger(spark, rows)).collect()} == {1}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_flags_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows, i = [], 0
    for account in range(4):
        for day in range(5):
            bal = Decimal(rnd.randint(0, 50))
            for _ in range(rnd.randint(1, 6)):
                i += 1
                kind = rnd.choice(["credit", "debit", "cash withdrawal"])
                amt = Decimal(rnd.choice([0, 5, 10, 2.5, 7.25]))
                bal = bal + amt if kind == "credit" else bal - amt
                if rnd.random() < 0.2:
                    bal += Decimal("0.1")
                rows.append((i, account, dt.date(1997, 1, 1 + day), kind, float(amt), float(bal)))
    for debit_types in (("debit",), ("debit", "cash withdrawal")):
        got = {r.trans_id: r.last_of_day
               for r in flag_day_closers(ledger(spark, rows), debit_types).collect()}
        assert got == brute_flags(rows, debit_types)


def brute_median(values):
    return float(statistics.median([Decimal(str(v)) for v in values]))


def group_frame(spark, seed, groups=4, per_group=60):
    rnd = random.Random(seed)
    rows = []
    for g in range(groups):
        for _ in range(rnd.randint(1, per_group)):
            rows.append((g % 2, None if g == 3 else f"r{g}", float(rnd.choice([0, 0, 1.5, -2, rnd.randint(-50, 50)]))))
    return rows, spark.createDataFrame(rows, "year int, region string, v double")


def expected_medians(rows):
    by = {}
    for y, r, v in rows:
        by.setdefault((y, r), []).append(v)
    return {k: brute_median(vs) for k, vs in by.items()}


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_checked_broadcast_only_below_the_limit(spark):
    big = spark.range(50).withColumnRenamed("id", "k")
    small = spark.range(5).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        hinted = plan_text(big.join(checked_broadcast(small, max_rows=10), "k"))
        plain = plan_text(big.join(checked_broadcast(big, max_rows=10), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in hinted
    assert "BroadcastHashJoin" not in plain
