"""Current-state tables: each key's row from the latest delivery that carries it.

Unlike bronze, which keeps a corrected row beside the old one, these tables
let a later delivery replace a key's earlier row: a loan's new status, an
account's corrected frequency, a district re-sent with an added column.

A keyed table is stored merge-on-read: merging a delivery writes that
delivery's cleaned rows (with their landing time) into the delivery's own
folder, replacing it, so merging costs as much as the delivery, not the
table, and merging the same delivery again changes nothing.  The current
row of each key is picked when the table is read: one shuffle on the key.
Each entry point merges all deliveries of its table in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators.cleaning import clean_rows
from ledgerlake.operators.latest import latest_per_key
from ledgerlake.plans.bronze import cleaned_rows_sql
from ledgerlake.plans.common import scratch_lake
from ledgerlake.sources.lake import Lake
from ledgerlake.sources.tables import read_source
from ledgerlake.specs import DELIVERY, LANDED_AT, spec


def merge_into_keyed(lake: Lake, table: str, delivery_rows: DataFrame, name: str | None = None) -> None:
    """Merge deliveries (raw rows with lineage) into the keyed table of ``table``, all in one pass.

    Each delivery replaces only its own stored rows.
    """
    s = spec(table)
    cleaned = clean_rows(delivery_rows, s, keep_lineage=True).select(
        *s.bronze_columns, LANDED_AT, DELIVERY)
    (cleaned.distinct().write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(DELIVERY).parquet(lake.path("silver", name or f"{table}_latest")))


def current_rows(spark: SparkSession, lake: Lake, table: str, name: str | None = None) -> DataFrame:
    """The current row of every key: the one from the latest delivery merged."""
    s = spec(table)
    merged = spark.read.option("mergeSchema", "true").parquet(
        lake.path("silver", name or f"{table}_latest")
    )
    return latest_per_key(merged, s.key, s.bronze_columns).select(*s.bronze_columns)


def merge_deliveries(spark: SparkSession, lake: Lake, table: str, raw: DataFrame) -> DataFrame:
    """Merge all deliveries of ``raw`` into the keyed table; return the current rows."""
    merge_into_keyed(lake, table, raw)
    return current_rows(spark, lake, table)


def _latest_job(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    lake = scratch_lake(spark, f"latest-{table}")
    return merge_deliveries(spark, lake, table, read_source(spark, source_dir, table))


def loan_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current row per loan: a status change in a later delivery replaces the old one."""
    return _latest_job(spark, source_dir, "loan")


def account_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current row per account, corrections replacing earlier values."""
    return _latest_job(spark, source_dir, "bank_account")


def district_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current row per district, so a re-sent file with a new column does not double it."""
    return _latest_job(spark, source_dir, "district")


def trans_latest_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ledger keyed by transaction id, a later delivery's version replacing the earlier."""
    return _latest_job(spark, source_dir, "trans")


# --- The same results in SQL, over the source tables -------------------------


def _latest_sql(table: str) -> str:
    s = spec(table)
    cols = ", ".join(s.bronze_columns)
    return f"""
SELECT DISTINCT {cols} FROM (
  SELECT *, rank() OVER (PARTITION BY {s.key} ORDER BY landed_at DESC) AS r
  FROM ({cleaned_rows_sql(table)}))
WHERE r = 1
"""


LOAN_LATEST_SQL = _latest_sql("loan")
ACCOUNT_LATEST_SQL = _latest_sql("bank_account")
DISTRICT_LATEST_SQL = _latest_sql("district")
TRANS_LATEST_UPSERT_SQL = _latest_sql("trans")
STANDING_ORDER_LATEST_SQL = _latest_sql("standing_order")
