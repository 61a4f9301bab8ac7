"""Ledger-level tables: previous balances, daily balance sets and closing balances,
plus ledger analyses that feed on the monthly measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.dates import month_start
from ledgerlake.operators.closing import (
    daily_balance_sets,
    daily_closing_balances,
    flag_day_closers,
    month_end_balances,
    with_previous_balance,
)
from ledgerlake.operators.day_order import order_within_days
from ledgerlake.operators.panel import monthly_measures
from ledgerlake.plans.bronze import BRONZE_SQL
from ledgerlake.plans.common import bronze_from_source, current_from_source
from ledgerlake.plans.gold_sql import monthly_measures_sql, transaction_model_sql
from ledgerlake.plans.silver import (
    ACCOUNT_MODEL_SQL,
    MODEL_INPUTS,
    account_model_from,
    bronze_inputs,
)
from ledgerlake.specs import MISSING_DATE


def previous_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each bronze ledger row with the balance before it, as the closing-day test uses it."""
    ledger = bronze_from_source(spark, source_dir, "trans")
    return with_previous_balance(ledger).select(
        "trans_id", "account_id", "date", "type", "amount", "balance", "prev_balance"
    )


def daily_balance_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account and day, the sorted distinct balances the day's rows start from."""
    return daily_balance_sets(with_previous_balance(bronze_from_source(spark, source_dir, "trans")))


def month_end_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closing balance per account-month from the flagged closing rows, before gap filling."""
    return month_end_balances(flag_day_closers(bronze_from_source(spark, source_dir, "trans")))


def daily_closing_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closing balance of each account-day on which the closing-day test flags a row."""
    return daily_closing_balances(flag_day_closers(bronze_from_source(spark, source_dir, "trans")))


def loan_due_months(loans: DataFrame, measures: DataFrame) -> DataFrame:
    """For each loan: the months after it was granted, up to its duration and not past
    the last ledger month, and how many of them had a loan payment on its account.

    The due months of a loan are generated from its own row (at most
    ``duration`` of them), so no loan is ever compared with every month.
    """
    last_month = measures.agg(F.max("month")).scalar()
    paid = measures.where(F.col("made_loan_pmt")).select("account_id", "month")
    granted = (
        loans.where(F.col("date") != F.lit(MISSING_DATE).cast("date"))
        .select("loan_id", "account_id", "date", "duration")
        .distinct()
        .withColumn("first_due_month", F.add_months(month_start(F.col("date")), 1))
        .withColumn(
            "last_due_month",
            F.when(last_month.isNotNull(), F.least(
                F.add_months(month_start(F.col("date")), F.col("duration").cast("int")), last_month)),
        )
    )
    due = granted.select(
        "loan_id", "account_id", "date", "duration",
        F.explode_outer(
            F.when(
                F.col("last_due_month") >= F.col("first_due_month"),
                F.sequence("first_due_month", "last_due_month", F.expr("INTERVAL 1 MONTH")),
            )
        ).alias("month"),
    )
    flagged = due.join(paid.withColumn("_paid", F.lit(1)), ["account_id", "month"], "left")
    return (
        flagged.groupBy("loan_id", "account_id", "date", "duration")
        .agg(
            F.count("month").alias("due_months"),
            F.count("_paid").alias("paid_months"),
        )
        .select(
            "loan_id", "account_id",
            F.add_months(month_start(F.col("date")), 1).alias("first_due_month"),
            "duration", "due_months", "paid_months",
        )
    )


def loan_payment_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per loan, the months after it was granted and how many had a loan payment."""
    measures = monthly_measures(bronze_from_source(spark, source_dir, "trans"))
    return loan_due_months(bronze_from_source(spark, source_dir, "loan"), measures)


def card_type_activity(am: DataFrame, measures: DataFrame) -> DataFrame:
    """Yearly card withdrawals and transactions of accounts by the card types their
    owners hold; an account with several card types counts under each."""
    pairs = am.where(F.col("type").isNotNull()).select(
        "account_id", F.col("type").alias("card_type")
    ).distinct()
    joined = measures.join(pairs, "account_id", "inner").withColumn("year", F.year("month"))
    return joined.groupBy("year", "card_type").agg(
        F.count_distinct("account_id").alias("accounts"),
        F.sum("card_withdrawal_count").alias("card_withdrawals"),
        F.sum("transaction_count").alias("transactions"),
    )


def card_type_withdrawals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly card withdrawal activity of accounts by their owners' card type."""
    bronze = bronze_inputs(spark, source_dir, MODEL_INPUTS + ("trans",))
    am = account_model_from(spark, bronze)
    return card_type_activity(am, monthly_measures(bronze["trans"]))


def ledger_row_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order of the current ledger's rows within each account's day, as far as balances settle it."""
    return order_within_days(current_from_source(spark, source_dir, "trans"))


# --- The same results in SQL, over the source tables -------------------------

PREVIOUS_BALANCE_SQL = f"""
SELECT trans_id, account_id, date, type, amount, balance,
  CAST(round_even(CASE WHEN type = 'debit' THEN balance + amount ELSE balance - amount END, 1)
       AS DECIMAL(18,1)) AS prev_balance
FROM ({BRONZE_SQL['trans']})
"""

DAILY_BALANCE_SET_SQL = f"""
SELECT account_id, date, list_sort(list_distinct(list(prev_balance))) AS prev_balances,
  CAST(count(*) AS BIGINT) AS n_rows
FROM ({PREVIOUS_BALANCE_SQL}) GROUP BY account_id, date
"""

MONTH_END_BALANCE_SQL = f"""
SELECT account_id, month, date AS closing_date, trans_id AS closing_trans_id,
  balance AS end_of_month_balance FROM (
  SELECT account_id, CAST(date_trunc('month', date) AS DATE) AS month, date, trans_id, balance,
    row_number() OVER (PARTITION BY account_id, date_trunc('month', date)
                       ORDER BY date DESC, trans_id DESC, balance DESC) AS rn
  FROM ({transaction_model_sql()}) WHERE last_of_day = 1)
WHERE rn = 1
"""

DAILY_CLOSING_BALANCE_SQL = f"""
WITH tm AS ({transaction_model_sql()}),
f AS (SELECT account_id, date, balance,
        row_number() OVER (PARTITION BY account_id, date ORDER BY trans_id DESC, balance DESC) AS rn,
        count(*) OVER (PARTITION BY account_id, date) AS flagged_rows
      FROM tm WHERE last_of_day = 1),
d AS (SELECT account_id, date, count(*) AS day_rows FROM tm GROUP BY ALL)
SELECT f.account_id, f.date, f.balance AS closing_balance, CAST(f.flagged_rows AS BIGINT) AS flagged_rows,
  CAST(d.day_rows AS BIGINT) AS day_rows
FROM f JOIN d ON f.account_id = d.account_id AND f.date = d.date WHERE f.rn = 1
"""

LOAN_PAYMENT_MONTHS_SQL = f"""
WITH m AS ({monthly_measures_sql(BRONZE_SQL['trans'])}),
lastm AS (SELECT max(month) AS last_month FROM m),
l AS (SELECT DISTINCT loan_id, account_id, date, duration FROM ({BRONZE_SQL['loan']})
      WHERE date <> DATE '1900-01-01'),
w AS (SELECT l.*, CAST(date_trunc('month', l.date) + INTERVAL 1 MONTH AS DATE) AS first_due_month,
        least(CAST(date_trunc('month', l.date) + to_months(CAST(l.duration AS INTEGER)) AS DATE),
              lastm.last_month) AS last_due_month
      FROM l, lastm)
SELECT w.loan_id, w.account_id, w.first_due_month, w.duration,
  CAST(CASE WHEN w.last_due_month >= w.first_due_month
              THEN date_diff('month', w.first_due_month, w.last_due_month) + 1 ELSE 0 END AS BIGINT)
    AS due_months,
  CAST((SELECT count(*) FROM m WHERE m.account_id = w.account_id AND m.made_loan_pmt
          AND m.month BETWEEN w.first_due_month AND w.last_due_month) AS BIGINT) AS paid_months
FROM w
"""

CARD_TYPE_WITHDRAWALS_SQL = f"""
WITH pairs AS (SELECT DISTINCT account_id, type AS card_type FROM (
  {ACCOUNT_MODEL_SQL})
  WHERE type IS NOT NULL),
m AS ({monthly_measures_sql(BRONZE_SQL['trans'])})
SELECT CAST(year(m.month) AS INTEGER) AS year, pairs.card_type,
  CAST(count(DISTINCT m.account_id) AS BIGINT) AS accounts,
  CAST(sum(m.card_withdrawal_count) AS BIGINT) AS card_withdrawals,
  CAST(sum(m.transaction_count) AS BIGINT) AS transactions
FROM m JOIN pairs ON m.account_id = pairs.account_id GROUP BY ALL
"""
