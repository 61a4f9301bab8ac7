"""A hand-checked example run from raw codes to both gold tables.

All rows are invented for the test: three districts, three accounts and
eight ledger rows chosen so that every tricky rule shows up once (rows
out of id order within a day, a cash withdrawal that is not a debit, a
day whose rows all start from each other's balances, a month without any
ledger row, a leading gap and an account with no activity).
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.cleaning import bronze_rows
from ledgerlake.plans.gold import monthly_profile, owner_segments, regional_summary
from ledgerlake.plans.silver import build_account_model, transaction_model_from
from ledgerlake.specs import spec

LINEAGE = ("V1", "1999-01-04 02:15:00")


def raw(spark, table, rows):
    s = spec(table)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in s.raw_schema.fields)
    df = spark.createDataFrame(rows, schema)
    return df.withColumn("delivery", F.lit(LINEAGE[0])).withColumn(
        "landed_at", F.lit(LINEAGE[1]).cast("timestamp")
    )


def district_row(i, region, population, salary):
    return (i, f"d{i}", region, population, 1, 1, 1, 1, 1, 50.0, salary, "1.0", 1.0, 100, "10", 10, None)


@pytest.fixture(scope="module")
def bronze(spark):
    tables = {
        "district": [district_row(1, "north", 1_000_000, 12_000),
                     district_row(2, "south", 100_000, 8_000),
                     district_row(3, "south", 300_000, 10_000)],
        "bank_account": [(1, 1, "POPLATEK MESICNE", "970115"),
                         (2, 1, "POPLATEK MESICNE", "970301"),
                         (3, 2, "POPLATEK MESICNE", "970210")],
        "bank_client": [(101, "705213", 1), (102, "790306", 1), (103, "360101", 2), (104, "800101", 1)],
        "disp": [(11, 101, 1, "OWNER"), (12, 102, 2, "OWNER"), (13, 104, 2, "DISPONENT"),
                 (14, 103, 3, "OWNER")],
        "loan": [(1, 1, "970301", 1200.0, 12, 100.0, "B"), (2, 3, "970301", 1200.0, 12, 100.0, "C")],
        "card": [(1, 11, "gold", "970201 00:00:00"), (2, 13, "gold", "970401 00:00:00")],
        "trans": [
            (1, 1, "970115", "PRIJEM", "VKLAD", 1000.0, 1000.0, None, None, None),
            (3, 1, "970131", "VYDAJ", "VYBER KARTOU", 200.0, 800.0, None, None, None),
            (2, 1, "970131", "PRIJEM", None, 5.5, 805.5, "UROK", None, None),
            (4, 1, "970305", "VYDAJ", "PREVOD NA UCET", 100.0, 705.5, "UVER", None, None),
            (5, 1, "970320", "VYBER", "VYBER", 50.0, 655.5, None, None, None),
            (6, 1, "970410", "PRIJEM", "VKLAD", 300.0, 955.5, None, None, None),
            (7, 1, "970410", "VYDAJ", "VYBER", 300.0, 655.5, None, None, None),
            (8, 3, "970402", "PRIJEM", "VKLAD", 400.0, 400.0, None, None, None),
        ],
    }
    return {t: bronze_rows(raw(spark, t, rows), spec(t)) for t, rows in tables.items()}


@pytest.fixture(scope="module")
def models(spark, bronze):
    am = build_account_model(bronze["bank_account"], bronze["disp"], bronze["bank_client"],
                             bronze["district"], bronze["loan"], bronze["card"])
    tm = transaction_model_from(bronze["trans"])
    return am, tm


def test_closing_flags(models):
    _, tm = models
    flags = {r.trans_id: r.last_of_day for r in tm.collect()}
    assert flags == {1: 1, 3: 0, 2: 1, 4: 1, 5: 1, 6: 0, 7: 0, 8: 1}


def test_owner_ages_and_buckets(spark, models):
    am, _ = models
    rows = {r.account_id: r for r in owner_segments(am).collect()}
    assert (rows[1].gender, rows[1].age_bucket) == ("F", "18-30")
    assert (rows[2].gender, rows[2].age_bucket) == ("M", "<18")
    assert (rows[3].gender, rows[3].age_bucket) == ("M", "60+")
    ages = {r.account_id: r.owner_age_at_account_creation for r in am.collect()}
    assert ages[2] == pytest.approx(18.0)


def test_profile(models):
    am, tm = models
    got = {
        (r.account_id, str(r.month)): (
            r.total_credits, r.total_debits, r.net_cash_flow, r.transaction_count,
            r.end_of_month_balance, r.card_withdrawal_count, r.made_loan_pmt,
        )
        for r in monthly_profile(tm, am).collect()
    }
    D = Decimal
    assert got == {
        (1, "1997-01-01"): (D("1005.50"), D("200.00"), D("805.50"), 3, D("805.50"), 1, False),
        (1, "1997-03-01"): (D("0.00"), D("100.00"), D("-100.00"), 2, D("655.50"), 0, True),
        (1, "1997-04-01"): (D("300.00"), D("300.00"), D("0.00"), 2, D("655.50"), 0, False),
        (2, "1997-03-01"): (D("0.00"), D("0.00"), D("0.00"), 0, None, 0, False),
        (2, "1997-04-01"): (D("0.00"), D("0.00"), D("0.00"), 0, None, 0, False),
        (3, "1997-03-01"): (D("0.00"), D("0.00"), D("0.00"), 0, None, 0, False),
        (3, "1997-04-01"): (D("400.00"), D("0.00"), D("400.00"), 1, D("400.00"), 0, False),
    }


def test_summary(models, bronze):
    am, tm = models
    rows = regional_summary(monthly_profile(tm, am), am, bronze["district"]).collect()
    got = {(r.year, r.region): r for r in rows}
    north, south = got[(1997, "north")], got[(1997, "south")]
    assert (north.median_net_cash_flow, north.avg_transaction_count, north.active_account_count) == (
        0.0, pytest.approx(1.4), 2)
    assert (north.avg_sal, north.loan_default_rate_pct, north.gold_card_count) == (12000.0, 50.0, 1)
    assert (south.median_net_cash_flow, south.avg_transaction_count, south.active_account_count) == (
        200.0, pytest.approx(0.5), 1)
    assert (south.avg_sal, south.loan_default_rate_pct, south.gold_card_count) == (9500.0, 0.0, 0)
