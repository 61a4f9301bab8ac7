"""Accounts that stay, come and go from year to year, counted from stored set sketches.

Each delivery leaves one theta sketch of its accounts per year and operation.  Sketches
can be united, intersected and subtracted, so later counts need no ledger rows, and a
new delivery only adds its own sketches.  A sketch keeps at most 2 ** SKETCH_BITS
hashes: sets up to that size are counted exactly, and larger ones with a standard
error of about 0.8% of the accounts active in either year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.cleaning import clean_rows
from ledgerlake.plans.bronze import BRONZE_SQL
from ledgerlake.plans.common import scratch_lake
from ledgerlake.sources import fs
from ledgerlake.sources.lake import Lake
from ledgerlake.sources.tables import read_source
from ledgerlake.specs import DELIVERY, spec

SKETCH_BITS = 14
SUMMARIES = "account_year_sketches"


def summarise_deliveries(spark: SparkSession, lake: Lake, ledger: DataFrame) -> None:
    """Store the account sketches of the deliveries in ``ledger`` (cleaned rows with lineage) that have none yet."""
    path = lake.path("silver", SUMMARIES)
    if fs.exists(spark, path):
        ledger = ledger.join(F.broadcast(spark.read.parquet(path).select(DELIVERY).distinct()), DELIVERY, "left_anti")
    # A null operation stands for all of them.
    of = F.explode(F.array("operation", F.lit(None).cast("string"))).alias("operation")
    sketches = ledger.select(DELIVERY, F.year("date").alias("year"), "account_id", of).groupBy(
        DELIVERY, "year", "operation").agg(F.theta_sketch_agg("account_id", SKETCH_BITS).alias("accounts"))
    sketches.write.mode("append").parquet(path)


def retention(spark: SparkSession, lake: Lake) -> DataFrame:
    """Per year and operation: accounts also active the year before, only now, and only then."""
    years = spark.read.parquet(lake.path("silver", SUMMARIES)).groupBy("year", "operation").agg(
        F.theta_union_agg("accounts", SKETCH_BITS).alias("accounts"))
    latest = years.agg(F.max("year")).first()[0]
    sides = years.select("operation", F.inline(F.array(
        F.struct(F.col("year").alias("year"), F.col("accounts").alias("now"), F.lit(None).cast("binary").alias("before")),
        F.struct((F.col("year") + 1).alias("year"), F.lit(None).cast("binary").alias("now"), F.col("accounts").alias("before")))))
    pairs = sides.where(F.col("year") <= latest).groupBy("year", "operation").agg(
        F.first("now", True).alias("now"), F.first("before", True).alias("before"))

    def size(sketch, otherwise=None):
        whole = F.theta_sketch_estimate(otherwise) if otherwise else F.lit(None)
        return F.coalesce(F.theta_sketch_estimate(sketch), whole, F.lit(0)).cast("bigint")

    return pairs.select("year", "operation", size(F.theta_intersection("now", "before")).alias("stayed"),
                        size(F.theta_difference("now", "before"), "now").alias("came"),
                        size(F.theta_difference("before", "now"), "before").alias("gone"))


def yearly_account_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many accounts keep, take up and give up each kind of operation from year to year."""
    lake = scratch_lake(spark, "retention")
    summarise_deliveries(spark, lake, clean_rows(read_source(spark, source_dir, "trans"), spec("trans"), keep_lineage=True))
    return retention(spark, lake)


YEARLY_ACCOUNT_RETENTION_SQL = f"""
WITH t AS (SELECT DISTINCT year(date) AS year, account_id, operation FROM ({BRONZE_SQL['trans']})),
a AS (SELECT * FROM t UNION SELECT year, account_id, NULL FROM t),
b AS (
  SELECT year, account_id, operation, 1 AS now, 0 AS earlier FROM a
  UNION ALL SELECT year + 1, account_id, operation, 0, 1 FROM a WHERE year < (SELECT max(year) FROM a)),
s AS (SELECT year, account_id, operation, max(now) AS now, max(earlier) AS earlier FROM b GROUP BY ALL)
SELECT CAST(year AS INTEGER) AS year, operation, sum(now * earlier) AS stayed, sum(now * (1 - earlier)) AS came,
  sum((1 - now) * earlier) AS gone FROM s GROUP BY year, operation
"""
