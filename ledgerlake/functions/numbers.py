"""Numeric coercion and money typing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


# Decimal text with an optional exponent; "NaN", "inf" or "1.5d" are no numbers here.
NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def coerce_number(c: Column, to: T.DataType) -> Column:
    """Text to a number; text that is not such a number (``?``, ``12.5`` for an integer) is null.

    Integers go through ``decimal(38,10)`` so that ``12.0`` is accepted while a
    fractional value is rejected rather than truncated.
    """
    c = F.when(c.cast("string").rlike(NUMBER), c)
    if isinstance(to, T.IntegralType):
        dec = c.try_cast(T.DecimalType(38, 10))
        return F.when(dec == F.floor(dec), dec.try_cast(to))
    return c.try_cast(to)


def is_number(c: Column, to: T.DataType) -> Column:
    return coerce_number(c, to).isNotNull()


def to_money(c: Column) -> Column:
    """Exact money: ``decimal(18,2)``, rounding the binary double to the nearest cent."""
    return c.cast(MONEY)
