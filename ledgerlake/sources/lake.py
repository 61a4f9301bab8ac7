"""The layered lake: ``<root>/<layer>/<tenant>/<table>`` Parquet datasets.

Layers: ``raw`` (deliveries as landed, one folder per delivery label),
``bronze`` (cleaned, typed, deduplicated), ``silver`` (models), ``gold``
(published tables) and ``samples`` (fixed inspection extracts).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.sources import fs

LAYERS = ("raw", "bronze", "silver", "gold", "samples")
DEFAULT_TENANT = "default"


@dataclass(frozen=True)
class Lake:
    root: str
    tenant: str = DEFAULT_TENANT

    def path(self, layer: str, table: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.root.rstrip('/')}/{layer}/{self.tenant}/{table}"

    def write(self, df: DataFrame, layer: str, table: str, sort_by: tuple[str, ...] = ()) -> str:
        """Replace a layer table.  ``sort_by`` clusters rows within each file (no shuffle)."""
        out = df.sortWithinPartitions(*sort_by) if sort_by else df
        path = self.path(layer, table)
        out.write.mode("overwrite").parquet(path)
        return path

    def read(self, spark: SparkSession, layer: str, table: str) -> DataFrame:
        return spark.read.parquet(self.path(layer, table))

    def has(self, spark: SparkSession, layer: str, table: str) -> bool:
        return fs.exists(spark, f"{self.path(layer, table)}/_SUCCESS")

    def require(self, spark: SparkSession, layer: str, tables: tuple[str, ...]) -> None:
        missing = [t for t in tables if not self.has(spark, layer, t)]
        if missing:
            raise FileNotFoundError(
                f"{layer} tables {missing} are not built yet under {self.root}; build {layer} first"
            )
