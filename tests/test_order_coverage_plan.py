"""How payments are held against standing orders when there are many accounts."""

from __future__ import annotations

from ledgerlake.plans.flows import standing_order_coverage


def test_account_months_are_never_broadcast(spark, small_dir):
    plan = standing_order_coverage(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "explode" in plan
    for part in plan.split("BroadcastExchange")[1:]:
        assert "Generate explode" not in part.split("Exchange hashpartitioning")[0]
