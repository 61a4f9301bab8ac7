"""Source extracts: one dataset per table holding every delivery, with lineage columns."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.sources import fs
from ledgerlake.sources.deliveries import TEXT_SUFFIXES, read_delivery_file
from ledgerlake.specs import LINEAGE_COLUMNS, spec


def source_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_text_deliveries(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Rows of the table's text files, ``<table>.<delivery>.csv`` or ``.csv.gz``.

    A file's modification time is its landing time.  Deliveries are matched by column
    name; a column that one of them lacks is null on its rows.
    """
    parts = []
    for name, changed in fs.child_files(spark, source_dir):
        if name.startswith(f"{table}.") and name.endswith(TEXT_SUFFIXES):
            label = name[len(table) + 1:].removesuffix(".gz").rpartition(".")[0]
            landed_at = datetime.fromtimestamp(changed / 1000, timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
            parts.append(read_delivery_file(spark, f"{source_dir.rstrip('/')}/{name}", table, label, landed_at))
    if not parts:
        raise FileNotFoundError(f"neither {source_path(source_dir, table)} nor text deliveries of {table!r}")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """All delivered rows of ``table`` (every delivery, repeats kept).

    Declared columns come first, in declared order; lineage columns follow.
    Columns the declaration does not know pass through at the end.
    """
    if fs.exists(spark, source_path(source_dir, table)):
        df = spark.read.parquet(source_path(source_dir, table))
    else:
        df = read_text_deliveries(spark, source_dir, table)
    return in_declared_order(df, table)


def read_resent(spark: SparkSession, source_dir: str, table: str) -> DataFrame | None:
    """Deliveries of ``table`` that the bank sent again under their old labels, if there are any."""
    path = source_path(source_dir, f"{table}_resent")
    return in_declared_order(spark.read.parquet(path), table) if fs.exists(spark, path) else None


def in_declared_order(df: DataFrame, table: str) -> DataFrame:
    declared = [c for c in spec(table).raw_columns if c in df.columns]
    extra = [c for c in df.columns if c not in declared and c not in LINEAGE_COLUMNS]
    return df.select(*declared, *extra, *LINEAGE_COLUMNS)
