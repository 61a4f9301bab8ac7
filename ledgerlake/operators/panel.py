"""The account-month panel: calendar, spine, monthly measures and gap filling.

Monthly measures are one aggregation over the ledger with map-side partial
aggregation, so a very busy account is reduced to one row per month inside
each map task before anything is shuffled.  Everything after that works on
the panel, which has at most one row per account and calendar month.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import month_start
from ledgerlake.functions.ledger import DEFAULT_DEBIT_TYPES, month_of
from ledgerlake.functions.numbers import MONEY

# Upper bound on calendar months: two-digit years span at most 100 years,
# plus the month of the missing-date filler.  This bounds the calendar array every task carries.
MAX_CALENDAR_MONTHS = 100 * 12 + 1

MEASURES = (
    "total_credits",
    "total_debits",
    "net_cash_flow",
    "transaction_count",
    "card_withdrawal_count",
    "made_loan_pmt",
)


def monthly_measures(
    ledger: DataFrame,
    debit_types: Iterable[str] = DEFAULT_DEBIT_TYPES,
    with_closing: bool = False,
) -> DataFrame:
    """Per account and month with at least one ledger row: credit and debit totals,
    net flow, row count, card withdrawals and whether a loan payment was made.

    With ``with_closing`` (the ledger must carry ``last_of_day``) the same
    aggregation also returns ``end_of_month_balance``: the balance of the
    flagged row with the latest date, then highest ``trans_id``, then balance.
    """
    debit_types = list(debit_types)
    credits = F.sum(F.when(F.col("type") == "credit", F.col("amount")))
    debits = F.sum(F.when(F.col("type").isin(debit_types), F.col("amount")))
    aggs = [
        F.coalesce(credits, F.lit(0)).cast(MONEY).alias("total_credits"),
        F.coalesce(debits, F.lit(0)).cast(MONEY).alias("total_debits"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.count_if(F.col("operation") == "card withdrawal").alias("card_withdrawal_count"),
        F.coalesce(F.bool_or(F.col("k_symbol") == "loan payment"), F.lit(False)).alias("made_loan_pmt"),
    ]
    if with_closing:
        key = F.when(F.col("last_of_day") == 1, F.struct("date", "trans_id", "balance"))
        aggs.append(F.max(key).getField("balance").alias("end_of_month_balance"))
    out = ledger.groupBy("account_id", month_of(ledger).alias("month")).agg(*aggs)
    out = out.withColumn(
        "net_cash_flow", (F.col("total_credits") - F.col("total_debits")).cast(MONEY)
    )
    cols = ["account_id", "month", "total_credits", "total_debits", "net_cash_flow",
            "transaction_count", "card_withdrawal_count", "made_loan_pmt"]
    if with_closing:
        cols.append("end_of_month_balance")
    return out.select(*cols)


def ledger_calendar(ledger: DataFrame, gap_free: bool = False, date_column: str = "date") -> DataFrame:
    """Calendar months of the panel: every month with a ledger row on any account,
    or, with ``gap_free``, every month from the first to the last such month.

    ``ledger`` may also be the monthly measures (``date_column="month"``),
    which lets the calendar reuse the measures' aggregation.
    """
    months = ledger.select(month_start(F.col(date_column)).alias("month")).distinct()
    if not gap_free:
        return months
    return months.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )


def opening_months(accounts: DataFrame) -> DataFrame:
    """Earliest opening month per account over all its account rows."""
    return accounts.groupBy("account_id").agg(
        F.min(month_start(F.col("date"))).alias("opening_month")
    )


def calendar_array(calendar: DataFrame) -> Column:
    """The calendar as one sorted array, computed once as a scalar subquery.

    It holds at most :data:`MAX_CALENDAR_MONTHS` months, so every task can
    carry it.
    """
    return calendar.agg(F.array_sort(F.collect_list("month"))).scalar()


def _months_since_opening(opened: DataFrame, calendar: DataFrame) -> DataFrame:
    """``opened`` with one row per calendar month from its opening month on."""
    return opened.withColumn("_calendar", calendar_array(calendar)).withColumn(
        "month", F.explode(F.filter("_calendar", lambda m: m >= F.col("opening_month")))
    ).drop("_calendar")


def account_month_spine(accounts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every (account, calendar month) from the account's opening month on.

    Each account row is expanded over the calendar array where it is; no
    join is needed and the accounts are not shuffled again.
    """
    return _months_since_opening(opening_months(accounts), calendar).select(
        "account_id", "month", "opening_month"
    )


def account_panel(accounts: DataFrame, measures: DataFrame, calendar: DataFrame) -> DataFrame:
    """The gap-filled panel: every (account, calendar month) from the account's opening
    month on, with its measures; empty months get zeros and ``false``, and the closing
    balance is carried forward from the account's previous panel month (null before any).

    Everything after the monthly aggregation is keyed by ``account_id`` alone:
    each account's measures are gathered into one map (at most one entry per
    calendar month, so bounded by :data:`MAX_CALENDAR_MONTHS`), joined to the
    account's opening month, and expanded over the calendar (one array of at
    most :data:`MAX_CALENDAR_MONTHS` months, sent to every task).  The
    panel rows are generated where they are needed and are never shuffled; the
    forward fill reuses the same partitioning.
    """
    opened = opening_months(accounts)
    value_cols = [c for c in measures.columns if c not in ("account_id", "month")]
    per_account = measures.groupBy("account_id").agg(
        F.map_from_entries(
            F.collect_list(F.struct("month", F.struct(*value_cols).alias("v")))
        ).alias("_by_month")
    )
    rows = _months_since_opening(
        opened.join(per_account, "account_id", "left"), calendar
    ).select("account_id", "month", F.try_element_at("_by_month", F.col("month")).alias("_v"))
    zero = F.lit(0).cast(MONEY)
    by_account = Window.partitionBy("account_id").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return rows.select(
        "account_id",
        "month",
        F.coalesce("_v.total_credits", zero).alias("total_credits"),
        F.coalesce("_v.total_debits", zero).alias("total_debits"),
        F.coalesce("_v.net_cash_flow", zero).alias("net_cash_flow"),
        F.coalesce("_v.transaction_count", F.lit(0).cast("bigint")).alias("transaction_count"),
        F.last("_v.end_of_month_balance", ignorenulls=True).over(by_account).alias("end_of_month_balance"),
        F.coalesce("_v.card_withdrawal_count", F.lit(0).cast("bigint")).alias("card_withdrawal_count"),
        F.coalesce("_v.made_loan_pmt", F.lit(False)).alias("made_loan_pmt"),
    )
