"""Compact ``YYMMDD`` dates and calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-digit years at or above this pivot are 19YY, those below it 20YY.
CENTURY_PIVOT = 69


def _pair(c: Column, start: int, strict: bool) -> Column:
    text = F.substring(c, start, 2)
    return text.cast("int") if strict else text.try_cast("int")


def _century_year(yy: Column) -> Column:
    return F.when(yy >= CENTURY_PIVOT, yy + 1900).otherwise(yy + 2000)


def is_missing_text(c: Column) -> Column:
    return c.isNull() | (c == "")


def parse_compact_date(c: Column, missing: str = "1900-01-01") -> Column:
    """Date from the first six characters of ``c`` read as ``YYMMDD``.

    Years 69-99 are 19YY and 00-68 are 20YY.  A suffix such as `` 00:00:00``
    is ignored.  Null or empty text gives ``missing``.  Text that is not a
    valid date raises, so a corrupt delivery stops the load instead of
    silently turning into the filler date.
    """
    head = F.substring(c, 1, 6)
    parsed = F.make_date(
        _century_year(_pair(head, 1, True)), _pair(head, 3, True), _pair(head, 5, True)
    )
    # Checked explicitly so that the load stops whether or not ANSI mode is on.
    strict = F.when(head.rlike("^[0-9]{6}$") & parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("not a YYMMDD date: "), c))
    )
    return F.when(is_missing_text(c), F.lit(missing).cast("date")).otherwise(strict)


def try_parse_compact_date(c: Column) -> Column:
    """Like :func:`parse_compact_date`, but null where the text holds no valid date."""
    head = F.substring(c, 1, 6)
    text = F.concat(
        _century_year(_pair(head, 1, False)).cast("string"),
        F.substring(head, 3, 2),
        F.substring(head, 5, 2),
    )
    return F.when(head.rlike("^[0-9]{6}$"), F.try_to_date(text, "yyyyMMdd"))


def month_start(c: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(c, "month")
