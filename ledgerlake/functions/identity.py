"""Client identity: the packed ``YYMMDD`` birth number (month + 50 for women)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def birth_gender(birth_number: Column) -> Column:
    """'M' when the month digits are below 13, else 'F'."""
    mm = F.substring(birth_number, 3, 2).try_cast("int")
    return F.when(mm < 13, F.lit("M")).when(mm >= 13, F.lit("F"))


def birth_date(birth_number: Column) -> Column:
    """Birth date: year 1900 + YY, month MM mod 50, day DD.  An impossible date raises."""
    yy = F.substring(birth_number, 1, 2).cast("int")
    mm = F.substring(birth_number, 3, 2).cast("int") % 50
    dd = F.substring(birth_number, 5, 2).cast("int")
    born = F.make_date(yy + 1900, mm, dd)
    # Checked explicitly so that the load stops whether or not ANSI mode is on.
    return F.when(born.isNotNull(), born).otherwise(
        F.raise_error(F.concat(F.lit("birth number gives no date: "), birth_number))
    )


def with_birth_number_decoded(df: DataFrame, column: str = "birth_number") -> DataFrame:
    """Append ``gender`` and ``birth_date`` decoded from the birth number."""
    bn = F.col(column)
    return df.withColumns({"gender": birth_gender(bn), "birth_date": birth_date(bn)})
