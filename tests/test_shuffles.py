"""The ledger is dealt out once; what repeats cannot change is asked of the rows as they came."""

from __future__ import annotations

from ledgerlake.operators import cleaning
from ledgerlake.operators.closing import daily_closing_balances, flag_day_closers
from ledgerlake.operators.panel import monthly_measures
from ledgerlake.plans.common import bronze_from_source, ledger_by_month
from ledgerlake.plans.gold import account_month_spine
from ledgerlake.specs import spec


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_closing_balances_shuffle_the_ledger_once(spark, small_dir):
    found = daily_closing_balances(flag_day_closers(bronze_from_source(spark, small_dir, "trans")))
    assert plan_of(found).count("Exchange hashpartitioning") == 1


def test_monthly_measures_shuffle_the_ledger_once(spark, small_dir):
    found = monthly_measures(flag_day_closers(ledger_by_month(spark, small_dir)), with_closing=True)
    assert plan_of(found).count("Exchange hashpartitioning") == 1


def test_a_larger_ledger_makes_more_tasks_not_larger_ones(spark, monkeypatch):
    ledger = spark.range(1001).selectExpr(
        "id as trans_id", "id % 50 as account_id", "'930101' as date", "'PRIJEM' as type", "1.0 as amount", "1.0 as balance")
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 100)
    assert ", 11), REPARTITION_BY_NUM" in plan_of(cleaning.bronze_rows(ledger, spec("trans")))


def test_rows_are_compared_only_after_they_are_dealt_out(spark, small_dir):
    plan = plan_of(bronze_from_source(spark, small_dir, "trans"))
    assert "HashAggregate" not in plan[plan.index("Exchange hashpartitioning"):]


def test_calendar_does_not_look_for_repeats(spark, small_dir):
    plan = account_month_spine(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "k_symbol" in line and "Relation" not in line]
