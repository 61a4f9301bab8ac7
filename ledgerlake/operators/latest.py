"""Keyed "current row" tables: one row per key, taken from the latest delivery.

The current row of a key is the one with the greatest landing time among
all merged deliveries.  Picking it is one shuffle on the key; keys are
entity ids (a loan, an account, a transaction), so no key gathers more rows
than its number of deliveries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.specs import LANDED_AT


def latest_per_key(rows: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Per ``key`` the row (``columns``) with the greatest ``landed_at``.

    Rows of one key within one delivery are equal, so ties cannot disagree;
    the remaining columns still order ties so reruns pick the same row.
    """
    order = [F.col(LANDED_AT).desc()] + [F.col(c).asc_nulls_last() for c in columns if c != key]
    # Dealt out first, or every task that reads a file would sort its part of it as well.
    ranked = rows.repartition(key).withColumn("_rank", F.row_number().over(Window.partitionBy(key).orderBy(*order)))
    return ranked.where(F.col("_rank") == 1).select(*columns, LANDED_AT)
