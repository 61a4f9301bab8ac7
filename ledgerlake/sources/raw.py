"""The raw area: every delivery stored uncleaned under its table and delivery label.

Layout: ``<lake>/raw/<tenant>/<table>/delivery=<label>/``.  All deliveries
being landed for a table are written by one job that overwrites only their
own partitions (dynamic partition overwrite), so every other delivery stays
as it was.  Spark moves a partition into place only when the job commits;
after that each landed delivery gets a ``_LANDED`` marker, which is what
tells a complete landing from a half-written one.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.sources import fs
from ledgerlake.sources.lake import Lake
from ledgerlake.specs import DELIVERY, LANDED_AT

PREFIX = f"{DELIVERY}="
LANDED_MARKER = "_LANDED"
# Characters that partition folder names hold in escaped form.
ESCAPED = "\"#%'*/:=?\\\x7f{[]^"


@dataclass(frozen=True)
class Landing:
    table: str
    delivery: str
    written: bool


def delivery_folder(delivery: str) -> str:
    """The folder name Spark gives the partition of a label (special characters escaped)."""
    return PREFIX + "".join(f"%{ord(c):02X}" if c in ESCAPED or ord(c) < 32 else c for c in delivery)


def delivery_path(lake: Lake, table: str, delivery: str) -> str:
    return f"{lake.path('raw', table)}/{delivery_folder(delivery)}"


def landed_deliveries(spark: SparkSession, lake: Lake, table: str) -> list[str]:
    """Labels whose landing finished (a half-written folder does not count)."""
    labels = [unquote(d[len(PREFIX):]) for d in fs.child_dirs(spark, lake.path("raw", table)) if d.startswith(PREFIX)]
    return [lb for lb in labels if fs.exists(spark, f"{delivery_path(lake, table, lb)}/{LANDED_MARKER}")]


def deliveries_in_order(rows: DataFrame) -> list[str]:
    """Delivery labels of ``rows`` in landing order (one small row per delivery)."""
    firsts = rows.groupBy(DELIVERY).agg(F.min(LANDED_AT).alias("first_landed"))
    return [r[DELIVERY] for r in firsts.orderBy("first_landed", DELIVERY).collect()]


def land(
    spark: SparkSession,
    lake: Lake,
    table: str,
    rows: DataFrame,
    force: bool = True,
    deliveries: list[str] | None = None,
) -> list[Landing]:
    """Store each delivery of ``rows`` (one table, lineage columns included) uncleaned.

    With ``force`` every delivery is stored again, replacing its stored copy;
    without it a delivery already landed completely is skipped, judged by its
    table and label only.
    """
    labels = deliveries if deliveries is not None else deliveries_in_order(rows)
    already = set() if force else set(landed_deliveries(spark, lake, table))
    todo = [lb for lb in labels if lb not in already]
    if todo and deliveries is not None:
        # A label without rows has not been delivered for this table, and must not count as landed.
        held = {r[DELIVERY] for r in rows.where(F.col(DELIVERY).isin(todo)).select(DELIVERY).distinct().collect()}
        todo = [lb for lb in todo if lb in held]
    if todo:
        (
            rows.where(F.col(DELIVERY).isin(todo))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(DELIVERY)
            .parquet(lake.path("raw", table))
        )
        for label in todo:
            fs.touch(spark, f"{delivery_path(lake, table, label)}/{LANDED_MARKER}")
    return [Landing(table, lb, lb in todo) for lb in labels]


def read_raw(spark: SparkSession, lake: Lake, table: str, deliveries: list[str] | None = None) -> DataFrame:
    """Landed rows of ``table`` with their ``delivery`` label, each delivery by its own columns.

    Files are matched by column name and their schemas merged, so a column
    that only later deliveries carry is null on earlier ones.
    """
    labels = landed_deliveries(spark, lake, table) if deliveries is None else deliveries
    if not labels:
        raise FileNotFoundError(f"no landed delivery of {table!r} under {lake.path('raw', table)}")
    base = lake.path("raw", table)
    paths = [delivery_path(lake, table, lb) for lb in labels]
    reader = spark.read.option("mergeSchema", "true").option("basePath", base)
    inferred = reader.parquet(*paths).schema
    schema = T.StructType(
        [f for f in inferred.fields if f.name != DELIVERY] + [T.StructField(DELIVERY, T.StringType())]
    )
    return reader.schema(schema).parquet(*paths)
