"""Gaps in the ledger as each delivery left it, against a plain search over every state."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

import numpy as np

from ledgerlake.plans.history import unexplained_rows


def test_gaps_equal_brute_force(spark):
    # Made-up ledger rows: few days and balances, each row current for a random run of deliveries.
    rng, n = np.random.default_rng(8), 5
    rows = []
    for trans_id in range(400):
        since, until = sorted(rng.choice(n + 1, 2, replace=False).tolist())
        rows.append((int(rng.integers(12)), trans_id, date(2020, 1, int(rng.integers(1, 12))),
                     int(rng.integers(6)), int(rng.integers(6)), since, until if rng.random() < 0.3 else n))
    want = set()
    for place in range(n):
        by_day = defaultdict(lambda: defaultdict(list))
        for r in rows:
            if r[5] <= place < r[6]:
                by_day[r[0]][r[2]].append(r)
        for days in by_day.values():
            for day, held in days.items():
                before = max((d for d in days if d < day), default=None)
                offers = held + days.get(before, [])
                want |= {(place, r[1]) for r in held if not (before is None and r[4] == 0)
                         and not any(o[3] == r[4] and o[1] != r[1] for o in offers)}
    ledger = spark.createDataFrame(
        rows, "account_id long, trans_id long, date date, balance int, start_balance int, since int, until int")
    got = [(r.place, r.trans_id) for r in unexplained_rows(ledger, n).collect()]
    assert len(got) == len(set(got)) and set(got) == want and want
