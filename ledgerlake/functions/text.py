"""Text cleaning: blank detection, blank filling and whole-cell code translation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(c: Column) -> Column:
    """Null, empty or exactly one space.  Two spaces are not blank; nothing is trimmed."""
    return c.isNull() | (c == "") | (c == " ")


def fill_blank(c: Column, filler: str = "none") -> Column:
    return F.when(is_blank(c), F.lit(filler)).otherwise(c)


def translate_codes(c: Column, codes: Mapping[str, str]) -> Column:
    """Replace whole, exact cells listed in ``codes``; anything else passes unchanged."""
    out = None
    for code, name in codes.items():
        out = (F.when if out is None else out.when)(c == F.lit(code), F.lit(name))
    return c if out is None else out.otherwise(c)


def is_unknown_code(c: Column, codes: Mapping[str, str]) -> Column:
    """Non-blank text that matches no code of ``codes``."""
    return ~is_blank(c) & ~c.isin(list(codes))
