"""Closing-of-day logic on the ledger.

A ledger row "closes" its account's day when no row of the same account and
day starts from the balance this row ends at.  The start of a row is its
previous balance: balance plus amount for a debit, minus amount otherwise.

Instead of collecting each day's starting balances into a set (a group that
can grow without bound for a busy account), every row is emitted twice, once
keyed by the balance it ends at and once by the balance it starts from.  One
shuffle on ``(account_id, date, value)`` then brings each ending balance
together with any equal starting balance.  A ledger already dealt out by
account and date, or by account and month, is not shuffled again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.dates import month_start
from ledgerlake.functions.ledger import (
    DEFAULT_DEBIT_TYPES,
    MONTH_DEALT,
    PREVIOUS_BALANCE_SCALE,
    month_of,
    previous_balance,
)

_VALUE = T.DecimalType(18, 2)


def dealt_by_month(ledger: DataFrame, parts: int) -> DataFrame:
    """The ledger dealt out by account and month, so that neither days nor months are shuffled again.

    The column ``_month`` tells the month of each row.
    """
    return ledger.withColumn(MONTH_DEALT, month_start(F.col("date"))).repartition(parts, "account_id", MONTH_DEALT)


def with_previous_balance(
    ledger: DataFrame,
    debit_types: Iterable[str] = DEFAULT_DEBIT_TYPES,
    scale: int = PREVIOUS_BALANCE_SCALE,
) -> DataFrame:
    return ledger.withColumn(
        "prev_balance",
        previous_balance(F.col("balance"), F.col("amount"), F.col("type"), debit_types, scale),
    )


def flag_day_closers(
    ledger: DataFrame,
    debit_types: Iterable[str] = DEFAULT_DEBIT_TYPES,
    scale: int = PREVIOUS_BALANCE_SCALE,
) -> DataFrame:
    """Every ledger row plus ``last_of_day``: 0 when a row of the same account and
    date (itself included) starts from this row's balance, else 1."""
    cols = ledger.columns
    prev = previous_balance(F.col("balance"), F.col("amount"), F.col("type"), debit_types, scale)
    keyed = ledger.select(
        *cols,
        F.explode(
            F.array(
                F.struct(F.lit(False).alias("is_start"), F.col("balance").cast(_VALUE).alias("value")),
                F.struct(F.lit(True).alias("is_start"), prev.cast(_VALUE).alias("value")),
            )
        ).alias("_key"),
    )
    is_start = F.col("_key.is_start")
    day = [c for c in ("account_id", MONTH_DEALT, "date") if c in cols]
    # Start rows only carry their key; dropping the payload keeps the shuffle narrow.
    slim = keyed.select(
        *[
            F.col(c) if c in day else F.when(~is_start, F.col(c)).alias(c)
            for c in cols
        ],
        is_start.alias("_is_start"),
        F.col("_key.value").alias("_value"),
    )
    same_value = Window.partitionBy(*day, "_value")
    started = F.max(F.col("_is_start").cast("int")).over(same_value)
    return (
        slim.withColumn("_started", started)
        .where(~F.col("_is_start"))
        .select(
            *cols,
            F.when(F.col("_value").isNull() | (F.col("_started") == 0), F.lit(1))
            .otherwise(F.lit(0))
            .alias("last_of_day"),
        )
    )


def daily_balance_sets(with_prev: DataFrame) -> DataFrame:
    """Per account and day: sorted distinct starting balances and the row count."""
    return with_prev.groupBy("account_id", "date").agg(
        F.array_sort(F.collect_set("prev_balance")).alias("prev_balances"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def _closing_key(flagged: DataFrame, order: tuple[str, ...]) -> F.Column:
    return F.when(F.col("last_of_day") == 1, F.struct(*[F.col(c) for c in order]))


def month_end_balances(flagged: DataFrame) -> DataFrame:
    """Per account and month with a flagged row: the balance of the flagged row with the
    latest date, ties broken by the highest ``trans_id`` and then the highest balance."""
    key = _closing_key(flagged, ("date", "trans_id", "balance"))
    return (
        flagged.groupBy("account_id", month_of(flagged).alias("month"))
        .agg(F.max(key).alias("_c"))
        .where(F.col("_c").isNotNull())
        .select(
            "account_id",
            "month",
            F.col("_c.date").alias("closing_date"),
            F.col("_c.trans_id").alias("closing_trans_id"),
            F.col("_c.balance").alias("end_of_month_balance"),
        )
    )


def daily_closing_balances(flagged: DataFrame) -> DataFrame:
    """Per account and day with a flagged row: the flagged row with the highest
    ``trans_id`` (then balance) gives the closing balance."""
    key = _closing_key(flagged, ("trans_id", "balance"))
    return (
        flagged.groupBy("account_id", "date")
        .agg(
            F.max(key).alias("_c"),
            F.count_if(F.col("last_of_day") == 1).alias("flagged_rows"),
            F.count(F.lit(1)).alias("day_rows"),
        )
        .where(F.col("flagged_rows") > 0)
        .select(
            "account_id",
            "date",
            F.col("_c.balance").alias("closing_balance"),
            "flagged_rows",
            "day_rows",
        )
    )
