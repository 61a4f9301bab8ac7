"""Where money comes from and goes to: by purpose, by standing order and by household.

All jobs read the current ledger or the monthly panel, so corrected rows count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import month_start
from ledgerlake.operators.panel import account_month_spine, ledger_calendar
from ledgerlake.plans.common import bronze_from_source, cleaned_from_source, current_from_source
from ledgerlake.plans.current import (
    ACCOUNT_LATEST_SQL,
    DISTRICT_LATEST_SQL,
    STANDING_ORDER_LATEST_SQL,
    TRANS_LATEST_UPSERT_SQL,
)
from ledgerlake.plans.gold import account_month_cash_flow
from ledgerlake.plans.gold_sql import ACCOUNT_MONTH_CASH_FLOW_SQL, ACCOUNT_MONTH_SPINE_SQL
from ledgerlake.sources.tables import read_source, source_path

# Standing-order purposes that the ledger's payments are held against.
LOAN_PAYMENT = "loan payment"
HOUSEHOLD_PAYMENT = "household payment"
TRANSFER_OUT = "transfer out"
# Months in a row from which on payments to one partner count as recurring.
SHORTEST_SERIES = 3


def money(value: Column) -> Column:
    return value.cast("decimal(18,2)")


def purpose_flows(ledger: DataFrame, accounts: DataFrame, districts: DataFrame) -> DataFrame:
    """Monthly totals per region, transaction type, operation and purpose.

    The ledger is first summed per account, so the busiest account reaches the join as
    a few rows a month, and every account is one row of its group: counting rows
    counts accounts.
    """
    kinds = ["month", "type", "operation", "k_symbol"]
    per_account = ledger.withColumn("month", month_start(F.col("date"))).groupBy("account_id", *kinds).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("amount"))
    regions = accounts.join(districts, "district_id", "left").select("account_id", "region")
    return per_account.join(regions, "account_id", "left").groupBy("month", "region", *kinds[1:]).agg(
        F.sum("transactions").alias("transactions"), F.count("account_id").alias("accounts"),
        money(F.sum("amount")).alias("amount"))


def monthly_purpose_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly totals of the current ledger by region, type, operation and purpose."""
    return purpose_flows(*[current_from_source(spark, source_dir, t) for t in ("trans", "bank_account", "district")])


def amounts_by_purpose(rows: DataFrame, keys: list[str], suffix: str) -> DataFrame:
    """Sums of the loan and household amounts in ``rows``; other purposes are left out."""
    def total(purpose: str) -> Column:
        return money(F.sum(F.when(F.col("k_symbol") == purpose, F.col("amount")).otherwise(0)))

    return rows.where(F.col("k_symbol").isin(LOAN_PAYMENT, HOUSEHOLD_PAYMENT)).groupBy(*keys).agg(
        total(LOAN_PAYMENT).alias(f"loan_{suffix}"), total(HOUSEHOLD_PAYMENT).alias(f"household_{suffix}"))


def order_coverage(orders: DataFrame, payments: DataFrame, spine: DataFrame) -> DataFrame:
    """Per account-month of ``spine``: committed and paid amounts, and whether both purposes are covered."""
    committed = amounts_by_purpose(orders, ["account_id"], "committed")
    paid = amounts_by_purpose(payments.withColumn("month", month_start(F.col("date"))), ["account_id", "month"], "paid")
    nothing = F.lit(0).cast("decimal(18,2)")
    # Without the hint Spark takes the spine for as small as the accounts and sends it whole to every executor.
    return (
        spine.select("account_id", "month").join(committed.hint("shuffle_hash"), "account_id").join(paid, ["account_id", "month"], "left")
        .withColumns({c: F.coalesce(c, nothing) for c in ("loan_paid", "household_paid")})
        .select("account_id", "month", "loan_committed", "loan_paid", "household_committed", "household_paid",
                ((F.col("loan_paid") >= F.col("loan_committed"))
                 & (F.col("household_paid") >= F.col("household_committed"))).alias("covered"))
    )


def standing_order_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each month's loan and household payments cover the committed standing orders."""
    accounts = bronze_from_source(spark, source_dir, "bank_account")
    spine = account_month_spine(accounts, ledger_calendar(cleaned_from_source(spark, source_dir, "trans")))
    return order_coverage(current_from_source(spark, source_dir, "standing_order"),
                          current_from_source(spark, source_dir, "trans"), spine)


def household_flows(rights: DataFrame, accounts: DataFrame, cash_flow: DataFrame) -> DataFrame:
    """Combined monthly flows of every client with rights to two accounts or more.

    ``rights`` has client_id and account_id; repeats, and accounts that do not exist, do not count.
    """
    rights = rights.select("client_id", "account_id").distinct().join(accounts, "account_id", "left_semi")
    several = rights.groupBy("client_id").agg(F.count(F.lit(1)).alias("accounts")).where("accounts >= 2")
    months = rights.join(several, "client_id").join(cash_flow, "account_id")
    return months.groupBy("client_id", "month").agg(
        F.max("accounts").alias("accounts"), F.count(F.lit(1)).alias("open_accounts"),
        *[money(F.sum(c)).alias(c) for c in ("total_credits", "total_debits", "net_cash_flow")],
        F.sum("transaction_count").alias("transaction_count"))


def client_household_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Combined monthly flow of the accounts that a client holds, or has a mandate for."""
    rights = [df.select("client_id", "account_id") for df in (
        read_source(spark, source_dir, "disp"), spark.read.parquet(source_path(source_dir, "mandate")))]
    accounts = bronze_from_source(spark, source_dir, "bank_account")
    return household_flows(rights[0].unionByName(rights[1]), accounts, account_month_cash_flow(spark, source_dir))


def recurring_payments(ledger: DataFrame, orders: DataFrame) -> DataFrame:
    """Unbroken runs of months in which an account paid the same partner without a standing order.

    Payments are summed per month before anything else, so a busy account brings one row
    per partner and month to the search for runs.
    """
    series = ["account_id", "partner_account"]
    ordered = orders.select("account_id", F.col("account_to").alias("partner_account")).distinct()
    months = (
        ledger.where((F.col("operation") == TRANSFER_OUT) & F.col("account").isNotNull())
        .groupBy("account_id", F.col("account").alias("partner_account"), month_start(F.col("date")).alias("month"))
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("total"),
             F.min("amount").alias("lowest"), F.max("amount").alias("highest"))
        .join(ordered, series, "left_anti"))
    # Within a run, months and row numbers rise together.
    row = F.row_number().over(Window.partitionBy(*series).orderBy("month"))
    runs = months.withColumn("run", F.year("month") * 12 + F.month("month") - row).groupBy(*series, "run").agg(
        F.min("month").alias("first_month"), F.count(F.lit(1)).alias("months"), F.sum("payments").alias("payments"),
        money(F.sum("total")).alias("total_amount"), money(F.min("lowest")).alias("lowest_amount"),
        money(F.max("highest")).alias("highest_amount"))
    return runs.where(F.col("months") >= SHORTEST_SERIES).drop("run")


def recurring_payments_without_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments to the same partner month after month that no standing order of any delivery covers."""
    return recurring_payments(current_from_source(spark, source_dir, "trans"),
                              bronze_from_source(spark, source_dir, "standing_order"))


# --- The same results in SQL, over the source tables -------------------------

MONTHLY_PURPOSE_FLOWS_SQL = f"""
SELECT CAST(date_trunc('month', t.date) AS DATE) AS month, d.region, t.type, t.operation, t.k_symbol,
  count(*) AS transactions, count(DISTINCT t.account_id) AS accounts, CAST(sum(t.amount) AS DECIMAL(18,2)) AS amount
FROM ({TRANS_LATEST_UPSERT_SQL}) t
LEFT JOIN ({ACCOUNT_LATEST_SQL}) a ON t.account_id = a.account_id
LEFT JOIN ({DISTRICT_LATEST_SQL}) d ON a.district_id = d.district_id GROUP BY ALL
"""

STANDING_ORDER_COVERAGE_SQL = f"""
WITH c AS (
  SELECT account_id, coalesce(sum(amount) FILTER (WHERE k_symbol = 'loan payment'), 0) AS loan,
    coalesce(sum(amount) FILTER (WHERE k_symbol = 'household payment'), 0) AS household
  FROM ({STANDING_ORDER_LATEST_SQL}) WHERE k_symbol IN ('loan payment', 'household payment') GROUP BY account_id),
p AS (
  SELECT account_id, date_trunc('month', date) AS month, sum(amount) FILTER (WHERE k_symbol = 'loan payment') AS loan,
    sum(amount) FILTER (WHERE k_symbol = 'household payment') AS household
  FROM ({TRANS_LATEST_UPSERT_SQL}) GROUP BY ALL)
SELECT s.account_id, s.month, c.loan AS loan_committed, coalesce(p.loan, 0) AS loan_paid,
  c.household AS household_committed, coalesce(p.household, 0) AS household_paid,
  coalesce(p.loan, 0) >= c.loan AND coalesce(p.household, 0) >= c.household AS covered
FROM ({ACCOUNT_MONTH_SPINE_SQL}) s JOIN c ON s.account_id = c.account_id
LEFT JOIN p ON s.account_id = p.account_id AND s.month = p.month
"""

CLIENT_HOUSEHOLD_ACCOUNTS_SQL = f"""
WITH r AS (
  SELECT client_id, account_id FROM disp UNION SELECT client_id, account_id FROM mandate),
held AS (
  SELECT *, count(*) OVER (PARTITION BY client_id) AS accounts FROM r
  WHERE account_id IN (SELECT account_id FROM bank_account))
SELECT h.client_id, f.month, max(h.accounts) AS accounts, count(*) AS open_accounts,
  sum(f.total_credits) AS total_credits, sum(f.total_debits) AS total_debits,
  sum(f.net_cash_flow) AS net_cash_flow, sum(f.transaction_count) AS transaction_count
FROM held h JOIN ({ACCOUNT_MONTH_CASH_FLOW_SQL}) f ON h.account_id = f.account_id
WHERE h.accounts >= 2 GROUP BY ALL
"""

RECURRING_PAYMENTS_WITHOUT_ORDER_SQL = f"""
WITH p AS (
  SELECT account_id, account AS partner_account, CAST(date_trunc('month', date) AS DATE) AS month, amount
  FROM ({TRANS_LATEST_UPSERT_SQL}) t WHERE operation = 'transfer out' AND account IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM standing_order o WHERE o.account_id = t.account_id AND o.account_to = t.account)),
r AS (
  SELECT *, year(month) * 12 + month(month) - dense_rank() OVER (PARTITION BY account_id, partner_account ORDER BY month) AS run
  FROM p)
SELECT account_id, partner_account, min(month) AS first_month, count(DISTINCT month) AS months, count(*) AS payments,
  sum(amount) AS total_amount, min(amount) AS lowest_amount, max(amount) AS highest_amount
FROM r GROUP BY account_id, partner_account, run HAVING count(DISTINCT month) >= 3
"""
