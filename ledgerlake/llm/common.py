"""Helpers shared by the corpus operators: stored intermediates, words and keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import stored

__all__ = ["WORD", "documents", "stored", "unit_interval", "with_row"]

# A word is a run of characters other than the ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def with_row(docs: DataFrame, **columns: Column) -> DataFrame:
    """The documents packed in one struct ``row`` beside derived columns.

    Packing keeps the input's own columns, whatever their names, apart from
    the names an operator works with; ``select("row.*")`` restores them.
    """
    return docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
                       *[c.alias(n) for n, c in columns.items()])


def unit_interval(*keys: Column) -> Column:
    """A repeatable number in [0, 1) for each row, from a 64-bit hash of its keys."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(float(1 << 53))
