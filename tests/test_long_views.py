"""Jobs that look over years of deliveries: against SQL, planted cases and brute force."""

from __future__ import annotations

from datetime import date, datetime
from itertools import combinations

import numpy as np
import pytest

from ledgerlake.operators.breaks import centred_ranks, level_starts
from ledgerlake.plans import breaks, exposure, flows, loans, retention
from ledgerlake.plans.common import scratch_lake
from ledgerlake.streaming import jobs as streams
from tests.oracle import assert_same_rows

CASES = {
    "loan_survival_by_region": (loans.loan_survival_by_region, loans.LOAN_SURVIVAL_BY_REGION_SQL),
    "recurring_payments_without_order": (
        flows.recurring_payments_without_order, flows.RECURRING_PAYMENTS_WITHOUT_ORDER_SQL),
    "connected_client_groups": (exposure.connected_client_groups, exposure.CONNECTED_CLIENT_GROUPS_SQL),
    "yearly_account_retention": (retention.yearly_account_retention, retention.YEARLY_ACCOUNT_RETENTION_SQL),
    "stream_dormant_accounts": (streams.stream_dormant_accounts, streams.STREAM_DORMANT_ACCOUNTS_SQL),
}


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_equals_sql(spark, request, name, folder):
    source_dir = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, source_dir), source_dir, sql)


def test_survival_of_a_worked_example(spark):
    def at(month: int) -> datetime:
        return datetime(2020, month, 5)

    # Loans made up for the test: bad after 2 and after 4 months, seen 3 and 5 months, and one paid back after 1.
    rows = [(1, 1, date(2020, 1, 1), 12, "A", at(2)), (1, 1, date(2020, 1, 1), 12, "D", at(3)), (1, 1, date(2020, 1, 1), 12, "A", at(6)),
            (2, 1, date(2020, 1, 9), 12, "C", at(2)), (2, 1, date(2020, 1, 9), 12, "B", at(5)),
            (3, 1, date(2020, 3, 1), 12, "C", at(3)), (4, 1, date(2020, 1, 1), 12, "C", at(2)),
            (5, 1, date(2020, 1, 1), 1, "A", at(2)), (6, 1, date(1900, 1, 1), 12, "B", at(2))]
    delivered = spark.createDataFrame(rows, "loan_id long, account_id long, date date, duration long, status string, landed_at timestamp")
    got = [tuple(r) for r in loans.survival(loans.followed_loans(delivered), ["account_id"]).orderBy("months").collect()]
    assert [r[1:4] for r in got] == [(1, 5, 0), (2, 4, 1), (3, 3, 0), (4, 2, 1), (5, 1, 0)]
    assert np.allclose([r[4] for r in got], [1, 0.75, 0.75, 0.375, 0.375])


def test_sketches_of_large_sets_stay_near_the_truth(spark):
    lake = scratch_lake(spark, "many-accounts")
    ids = spark.range(100_000)
    for label, low, high, year in (("V1", 0, 60_000, 2019), ("V2", 40_000, 100_000, 2020), ("V2", 0, 60_000, 2021)):
        rows = ids.where(f"id >= {low} and id < {high}").selectExpr(
            "id as account_id", f"make_date({year}, 5, 1) as date", "'cash' as operation", f"'{label}-{year}' as delivery")
        # The second time, the delivery has its sketch already.
        for _ in range(2):
            retention.summarise_deliveries(spark, lake, rows)
    found = {(r.year, r.operation): r for r in retention.retention(spark, lake).collect()}
    for operation in (None, "cash"):
        for year in (2020, 2021):
            r = found[year, operation]
            assert np.allclose([r.stayed, r.came, r.gone], [20_000, 40_000, 40_000], atol=0.05 * 100_000)
    assert found[2019, "cash"].stayed == 0


def test_level_changes_equal_brute_force():
    rng = np.random.default_rng(2)
    for _ in range(300):
        n = int(rng.integers(1, 10))
        values = rng.integers(0, 4, n) + 10 * (np.arange(n) > rng.integers(0, n + 1))
        ranks = centred_ranks(values) / 2
        cost = 3 * ranks.var() * np.log(n)
        ways = [(round(sum(((s - s.mean()) ** 2).sum() for s in np.split(ranks, cut)) + cost * len(cut), 7), len(cut), cut)
                for k in range(n) for cut in combinations(range(1, n), k)]
        assert level_starts(values) == [0, *min(ways)[2]], values


def test_stretches_cover_the_panel(spark, small_dir):
    panel = breaks.account_month_cash_flow(spark, small_dir)
    found = breaks.flow_levels(panel)
    totals = found.selectExpr("sum(months)", "sum(total_net_cash_flow)").first()
    assert totals == panel.selectExpr("count(*)", "sum(net_cash_flow)").first()
    assert found.count() > found.select("account_id").distinct().count()
