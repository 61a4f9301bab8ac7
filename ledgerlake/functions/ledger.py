"""Ledger row arithmetic."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.dates import month_start

# Balance before a row, rounded to this many decimals for the closing-day test.
PREVIOUS_BALANCE_SCALE = 1
DEFAULT_DEBIT_TYPES = ("debit",)
# The month of a ledger row, on ledgers dealt out by account and month.
MONTH_DEALT = "_month"


def previous_balance(
    balance: Column,
    amount: Column,
    kind: Column,
    debit_types: Iterable[str] = DEFAULT_DEBIT_TYPES,
    scale: int = PREVIOUS_BALANCE_SCALE,
) -> Column:
    """Balance before the row: add back a debit, take away anything else.

    Rounded half to even, as exact decimals so no binary rounding creeps in.
    """
    before = F.when(kind.isin(list(debit_types)), balance + amount).otherwise(balance - amount)
    return F.bround(before, scale).cast(T.DecimalType(18, scale))


def month_of(ledger: DataFrame) -> Column:
    """The month of each ledger row; grouping by it needs no shuffle where the ledger is dealt out by month."""
    return F.col(MONTH_DEALT) if MONTH_DEALT in ledger.columns else month_start(F.col("date"))


def start_balance(balance: Column, amount: Column, kind: Column) -> Column:
    """The exact balance that a row starts from: a credit added its amount, anything else took it."""
    return F.when(kind == "credit", balance - amount).otherwise(balance + amount).cast("decimal(18,2)")
