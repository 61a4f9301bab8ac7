"""Shared plumbing for the job entry points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators.cleaning import bronze_rows, clean_rows, parts_for
from ledgerlake.operators.closing import dealt_by_month
from ledgerlake.operators.latest import latest_per_key
from ledgerlake.session import run_folder
from ledgerlake.sources.lake import Lake
from ledgerlake.sources.tables import read_source
from ledgerlake.specs import spec


def scratch_lake(spark: SparkSession, purpose: str) -> Lake:
    """A fresh lake under the session's shared work folder, for one run of a job."""
    return Lake(run_folder(spark, purpose))


def cleaned_from_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Cleaned rows of all deliveries with their repeats, for questions that repeats do not change."""
    return clean_rows(read_source(spark, source_dir, table), spec(table))


def bronze_from_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Bronze rows of ``table`` computed straight from its source dataset."""
    return bronze_rows(read_source(spark, source_dir, table), spec(table))


def ledger_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The bronze ledger, dealt out by account and month."""
    raw = read_source(spark, source_dir, "trans")
    return dealt_by_month(clean_rows(raw, spec("trans")), parts_for(raw)).distinct()


def current_from_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """The current row of every key of ``table``, from its latest delivery."""
    s = spec(table)
    cleaned = clean_rows(read_source(spark, source_dir, table), s, keep_lineage=True)
    return latest_per_key(cleaned, s.key, s.bronze_columns).select(*s.bronze_columns)


def publish(spark: SparkSession, df: DataFrame, lake: Lake, layer: str, table: str,
            sort_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as a layer table and return the stored rows."""
    lake.write(df, layer, table, sort_by)
    return lake.read(spark, layer, table)
