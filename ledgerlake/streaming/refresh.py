"""Streaming bronze where a delivery may be re-sent under its label with new content.

Bronze is kept per delivery label: ``<lake>/bronze/<tenant>/<table>_by_delivery/delivery=<label>/``
holds the cleaned distinct rows of that delivery's current content.  When a
micro-batch brings files of a label, the label's complete landed folder is
re-read and its bronze partition replaced, so a forced re-landing replaces
the delivery's earlier rows instead of adding to them.  The bronze table is
the distinct union of all delivery partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.cleaning import clean_rows
from ledgerlake.sources.lake import Lake
from ledgerlake.sources.raw import delivery_folder, delivery_path
from ledgerlake.specs import DELIVERY, spec


def by_delivery_path(lake: Lake, table: str) -> str:
    return lake.path("bronze", f"{table}_by_delivery")


@dataclass
class DeliveryReplacer:
    """``foreachBatch`` handler: rebuild the bronze partition of every label in the batch."""

    lake: Lake
    table: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # One small row per delivery label present in the batch.
        labels = [r[DELIVERY] for r in batch.select(DELIVERY).distinct().collect()]
        for label in sorted(labels):
            landed = spark.read.parquet(delivery_path(self.lake, self.table, label))
            rows = clean_rows(landed, spec(self.table)).distinct()
            rows.write.mode("overwrite").parquet(
                f"{by_delivery_path(self.lake, self.table)}/{delivery_folder(label)}"
            )


def refreshed_bronze(spark: SparkSession, lake: Lake, table: str) -> DataFrame:
    """Distinct cleaned rows over the current content of every delivery."""
    rows = spark.read.parquet(by_delivery_path(lake, table))
    return rows.select(*spec(table).bronze_columns).distinct()


def refresh_changes(before: DataFrame, after: DataFrame, table: str) -> DataFrame:
    """One row: how many distinct rows ``after`` holds, and how many left or joined since ``before``."""
    columns = spec(table).bronze_columns
    sides = before.select(*columns, F.lit(1).alias("held")).unionByName(after.select(*columns, F.lit(2).alias("held")))
    return sides.groupBy(*columns).agg(F.sum("held").alias("held")).agg(
        F.count_if(F.col("held") >= 2).alias("row_count"),
        F.count_if(F.col("held") == 1).alias("removed_rows"),
        F.count_if(F.col("held") == 2).alias("added_rows"),
    ).select(F.lit(table).alias("table_name"), "row_count", "removed_rows", "added_rows")
