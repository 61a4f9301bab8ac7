"""The gold tables and their building blocks stated in plain SQL over the source tables.

These are independent statements of what the gold jobs compute (row-at-a-
time windows and whole-group medians, no sketches); the tests run them on
DuckDB and compare them with the Spark jobs.
"""

from __future__ import annotations

from ledgerlake.plans.bronze import BRONZE_SQL
from ledgerlake.plans.silver import ACCOUNT_MODEL_SQL


def _in_list(values: tuple[str, ...]) -> str:
    return ", ".join(f"'{v}'" for v in values)


def transaction_model_sql(debit_types: tuple[str, ...] = ("debit",)) -> str:
    prev = (
        f"round_even(CASE WHEN type IN ({_in_list(debit_types)}) THEN balance + amount "
        "ELSE balance - amount END, 1)"
    )
    return f"""
WITH t AS ({BRONZE_SQL['trans']}),
p AS (SELECT DISTINCT account_id, date, {prev} AS pb FROM t)
SELECT t.*, CASE WHEN EXISTS (SELECT 1 FROM p WHERE p.account_id = t.account_id
                              AND p.date = t.date AND p.pb = t.balance) THEN 0 ELSE 1 END AS last_of_day
FROM t
"""


def monthly_measures_sql(ledger: str, debit_types: tuple[str, ...] = ("debit",)) -> str:
    return f"""
SELECT account_id, CAST(date_trunc('month', date) AS DATE) AS month,
  CAST(coalesce(sum(CASE WHEN type = 'credit' THEN amount END), 0) AS DECIMAL(18,2)) AS total_credits,
  CAST(coalesce(sum(CASE WHEN type IN ({_in_list(debit_types)}) THEN amount END), 0) AS DECIMAL(18,2))
    AS total_debits,
  CAST(coalesce(sum(CASE WHEN type = 'credit' THEN amount END), 0)
     - coalesce(sum(CASE WHEN type IN ({_in_list(debit_types)}) THEN amount END), 0) AS DECIMAL(18,2))
    AS net_cash_flow,
  CAST(count(*) AS BIGINT) AS transaction_count,
  CAST(count(*) FILTER (WHERE operation = 'card withdrawal') AS BIGINT) AS card_withdrawal_count,
  coalesce(bool_or(k_symbol = 'loan payment'), false) AS made_loan_pmt
FROM ({ledger}) GROUP BY ALL
"""


def month_end_sql(tm: str) -> str:
    return f"""
SELECT account_id, month, date AS closing_date, trans_id AS closing_trans_id,
  balance AS end_of_month_balance FROM (
  SELECT account_id, CAST(date_trunc('month', date) AS DATE) AS month, date, trans_id, balance,
    row_number() OVER (PARTITION BY account_id, date_trunc('month', date)
                       ORDER BY date DESC, trans_id DESC, balance DESC) AS rn
  FROM ({tm}) WHERE last_of_day = 1)
WHERE rn = 1
"""


def calendar_sql(tm: str, gap_free: bool = False) -> str:
    if not gap_free:
        return f"SELECT DISTINCT CAST(date_trunc('month', date) AS DATE) AS month FROM ({tm})"
    return f"""
SELECT CAST(m AS DATE) AS month FROM (
  SELECT unnest(generate_series(min(date_trunc('month', date)), max(date_trunc('month', date)),
                                INTERVAL 1 MONTH)) AS m FROM ({tm}))
"""


def cash_flow_panel_sql(tm: str, accounts: str, debit_types=("debit",), gap_free=False) -> str:
    """Panel rows; ``accounts`` yields ``account_id`` and opening ``date``."""
    return f"""
WITH tm AS ({tm}), meas AS ({monthly_measures_sql('SELECT * FROM tm', debit_types)}),
eom AS ({month_end_sql('SELECT * FROM tm')}),
cal AS ({calendar_sql('SELECT * FROM tm', gap_free)}),
acc AS ({accounts}),
spine AS (SELECT DISTINCT acc.account_id, cal.month FROM acc, cal
          WHERE cal.month >= CAST(date_trunc('month', acc.date) AS DATE))
SELECT s.account_id, s.month,
  coalesce(m.total_credits, 0)::DECIMAL(18,2) AS total_credits,
  coalesce(m.total_debits, 0)::DECIMAL(18,2) AS total_debits,
  coalesce(m.net_cash_flow, 0)::DECIMAL(18,2) AS net_cash_flow,
  coalesce(m.transaction_count, 0)::BIGINT AS transaction_count,
  last_value(e.end_of_month_balance IGNORE NULLS) OVER (
    PARTITION BY s.account_id ORDER BY s.month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
  ) AS end_of_month_balance,
  coalesce(m.card_withdrawal_count, 0)::BIGINT AS card_withdrawal_count,
  coalesce(m.made_loan_pmt, false) AS made_loan_pmt
FROM spine s
LEFT JOIN meas m ON s.account_id = m.account_id AND s.month = m.month
LEFT JOIN eom e ON s.account_id = e.account_id AND s.month = e.month
"""


def age_bucket_sql(x: str) -> str:
    return (
        f"CASE WHEN {x} >= 0 AND {x} <= 18 THEN '<18' WHEN {x} > 18 AND {x} <= 30 THEN '18-30' "
        f"WHEN {x} > 30 AND {x} <= 45 THEN '31-45' WHEN {x} > 45 AND {x} <= 60 THEN '46-60' "
        f"WHEN {x} > 60 AND {x} <= 1000 THEN '60+' END"
    )


def profile_sql(debit_types=("debit",), gap_free=False) -> str:
    panel = cash_flow_panel_sql(
        transaction_model_sql(debit_types),
        f"SELECT account_id, account_date AS date FROM ({ACCOUNT_MODEL_SQL})",
        debit_types, gap_free,
    )
    return f"""
WITH p AS ({panel}), am AS ({ACCOUNT_MODEL_SQL})
SELECT p.*, am.gender, {age_bucket_sql('am.owner_age_at_account_creation')} AS age_bucket, am.region
FROM p JOIN am ON p.account_id = am.account_id
"""


ACCOUNT_MONTHLY_PROFILE_SQL = profile_sql()
PROFILE_CASH_WITHDRAWALS_AS_DEBITS_SQL = profile_sql(("debit", "cash withdrawal"))
PROFILE_FULL_CALENDAR_SQL = profile_sql(gap_free=True)

_PANEL_SQL = cash_flow_panel_sql(
    transaction_model_sql(), f"SELECT account_id, date FROM ({BRONZE_SQL['bank_account']})"
)
ACCOUNT_MONTH_CASH_FLOW_SQL = f"""
SELECT account_id, month, total_credits, total_debits, net_cash_flow, transaction_count, end_of_month_balance
FROM ({_PANEL_SQL})
"""

MONTH_END_BALANCE_SQL = month_end_sql(transaction_model_sql())

MONTHLY_ACCOUNT_MEASURES_SQL = monthly_measures_sql(BRONZE_SQL["trans"])

ACCOUNT_MONTH_SPINE_SQL = f"""
WITH cal AS ({calendar_sql(BRONZE_SQL['trans'])}),
op AS (SELECT account_id, min(CAST(date_trunc('month', date) AS DATE)) AS opening_month
       FROM ({BRONZE_SQL['bank_account']}) GROUP BY account_id)
SELECT op.account_id, cal.month, op.opening_month FROM op, cal WHERE cal.month >= op.opening_month
"""

ACCOUNT_OWNER_SEGMENT_SQL = f"""
SELECT DISTINCT account_id, gender, {age_bucket_sql('owner_age_at_account_creation')} AS age_bucket,
  region FROM ({ACCOUNT_MODEL_SQL})
"""

_DISTRICT_SALARY_SQL = f"""
SELECT region, coalesce(sum(CAST(population AS DOUBLE) * CAST(avg_salary AS DOUBLE)), 0)
  / nullif(sum(CAST(population AS DOUBLE)), 0) AS avg_sal
FROM ({BRONZE_SQL['district']}) GROUP BY region
"""

REGIONAL_ACCOUNT_KPIS_SQL = f"""
WITH k AS (
  SELECT region, CAST(count(*) AS BIGINT) AS model_rows,
    CAST(count(*) FILTER (WHERE type = 'gold') AS BIGINT) AS gold_card_count,
    CAST(count(*) FILTER (WHERE loan_status_category = 'bad') AS BIGINT) AS bad_rows
  FROM ({ACCOUNT_MODEL_SQL}) WHERE region IS NOT NULL GROUP BY region)
SELECT k.region, s.avg_sal, k.model_rows, k.gold_card_count, k.bad_rows,
  100.0 * k.bad_rows / k.model_rows AS loan_default_rate_pct
FROM k LEFT JOIN ({_DISTRICT_SALARY_SQL}) s ON k.region = s.region
"""

DEFAULT_RATE_OVER_LOANS_SQL = f"""
SELECT region, CAST(count(*) FILTER (WHERE has_loan) AS BIGINT) AS loan_rows,
  CAST(count(*) FILTER (WHERE has_loan AND loan_status_category = 'bad') AS BIGINT) AS bad_rows,
  100.0 * count(*) FILTER (WHERE has_loan AND loan_status_category = 'bad')
    / nullif(count(*) FILTER (WHERE has_loan), 0) AS loan_default_rate_pct
FROM ({ACCOUNT_MODEL_SQL}) WHERE region IS NOT NULL GROUP BY region
"""

REGIONAL_SEGMENT_SUMMARY_SQL = f"""
WITH g AS (
  SELECT CAST(year(month) AS INTEGER) AS year, region,
    median(CAST(net_cash_flow AS DOUBLE)) AS median_net_cash_flow,
    avg(transaction_count) AS avg_transaction_count,
    CAST(count(DISTINCT account_id) AS BIGINT) AS active_account_count
  FROM ({ACCOUNT_MONTHLY_PROFILE_SQL}) WHERE region IS NOT NULL GROUP BY ALL),
k AS ({REGIONAL_ACCOUNT_KPIS_SQL})
SELECT g.year, g.region, g.median_net_cash_flow, g.avg_transaction_count, g.active_account_count,
  k.avg_sal, k.loan_default_rate_pct, k.gold_card_count
FROM g LEFT JOIN k ON g.region = k.region
"""

BUILD_GOLD_LAYER_SQL = f"""
WITH p AS (SELECT CAST(count(*) AS BIGINT) AS n FROM ({ACCOUNT_MONTHLY_PROFILE_SQL})),
s AS (SELECT CAST(count(*) AS BIGINT) AS n FROM ({REGIONAL_SEGMENT_SUMMARY_SQL}))
SELECT 'account_monthly_profile' AS table_name, n AS row_count FROM p
UNION ALL SELECT 'regional_segment_summary', n FROM s
UNION ALL SELECT 'sample_account_monthly_profile', least(n, 100) FROM p
UNION ALL SELECT 'sample_regional_segment_summary', least(n, 100) FROM s
"""
