"""Tables kept current from the rows each bronze micro-batch adds.

Both handlers write one folder per batch id with ``overwrite``, so a replayed
batch rewrites its own output; readers combine the batch folders.

* :class:`MonthlyFlowDeltas` stores each batch's per-(account, month) sums.
  A late row only adds a delta for its old month; the table is the sum of
  all deltas, so no month is ever closed and nothing is dropped for
  lateness.
* :class:`ClosingFlagRefresher` recomputes ``last_of_day`` for every
  (account, day) a batch touched, over all rows stored so far; the current
  flags of a day are the ones from the latest batch that touched it.
* :class:`ActiveMonths` stores each account's months with rows, each month
  once however many rows and batches it has.  Silence needs no row of its
  own: it shows against the latest month of the whole ledger.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import month_start
from ledgerlake.operators.closing import flag_day_closers
from ledgerlake.sources import fs
from ledgerlake.sources.lake import Lake
from ledgerlake.specs import MISSING_DATE, spec
from ledgerlake.streaming.deliveries import BATCH, YEAR, read_stream_table

FLOW_COLUMNS = ("total_credits", "total_debits", "transaction_count")


def _batch_path(lake: Lake, name: str, batch_id: int) -> str:
    return f"{lake.path('silver', name)}/{BATCH}={batch_id}"


@dataclass
class MonthlyFlowDeltas:
    lake: Lake
    name: str = "account_month_flows_delta"

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        delta = rows.groupBy("account_id", month_start(F.col("date")).alias("month")).agg(
            F.coalesce(F.sum(F.when(F.col("type") == "credit", F.col("amount"))), F.lit(0))
            .alias("total_credits"),
            F.coalesce(F.sum(F.when(F.col("type") == "debit", F.col("amount"))), F.lit(0))
            .alias("total_debits"),
            F.count(F.lit(1)).alias("transaction_count"),
        )
        delta.write.mode("overwrite").parquet(_batch_path(self.lake, self.name, batch_id))

    def current(self, spark: SparkSession) -> DataFrame:
        """Monthly totals per account over every batch so far."""
        deltas = spark.read.parquet(self.lake.path("silver", self.name))
        sums = deltas.groupBy("account_id", "month").agg(
            F.sum("total_credits").cast("decimal(18,2)").alias("total_credits"),
            F.sum("total_debits").cast("decimal(18,2)").alias("total_debits"),
            F.sum("transaction_count").alias("transaction_count"),
        )
        return sums.select(
            "account_id", "month", "total_credits", "total_debits",
            (F.col("total_credits") - F.col("total_debits")).cast("decimal(18,2)").alias("net_cash_flow"),
            "transaction_count",
        )


@dataclass
class ClosingFlagRefresher:
    lake: Lake
    table: str = "trans"
    name: str = "closing_flags"

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        touched = rows.select("account_id", "date").distinct()
        stored = read_stream_table(spark, self.lake, self.table, before=batch_id + 1)
        if stored.where(F.col(BATCH) < batch_id).isEmpty():
            # Nothing is stored but these rows.
            flag_day_closers(rows.repartition("account_id", "date")).write.mode("overwrite").parquet(
                _batch_path(self.lake, self.name, batch_id))
            return
        if YEAR in stored.columns:
            # At most one value per calendar year, so the list is small.
            years = [r[0] for r in touched.select(F.year("date")).distinct().collect()]
            stored = stored.where(F.col(YEAR).isin(years))
        cols = list(spec(self.table).bronze_columns)
        day_rows = stored.select(*cols).join(touched, ["account_id", "date"], "left_semi")
        flag_day_closers(day_rows).write.mode("overwrite").parquet(
            _batch_path(self.lake, self.name, batch_id)
        )

    def current(self, spark: SparkSession) -> DataFrame:
        """Every stored ledger row with the flag from the latest batch that touched its day."""
        path = self.lake.path("silver", self.name)
        if not fs.exists(spark, path):
            raise FileNotFoundError("no closing flags computed yet")
        versions = spark.read.parquet(path)
        # The first batch, mostly the largest, replaces nothing, so only the days of later ones are looked up.
        first = versions.agg(F.min(BATCH)).first()[0]
        renewed = versions.where(F.col(BATCH) > F.lit(first)).groupBy("account_id", "date").agg(F.max(BATCH).alias("renewed"))
        cols = list(spec(self.table).bronze_columns) + ["last_of_day"]
        return versions.join(renewed, ["account_id", "date"], "left").where(
            F.coalesce(F.col(BATCH) == F.col("renewed"), F.lit(True))).select(*cols)


@dataclass
class ActiveMonths:
    lake: Lake
    name: str = "active_months"

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        months = rows.where(F.col("date") != F.lit(MISSING_DATE).cast("date")).select(
            "account_id", month_start(F.col("date")).alias("month")).distinct()
        if fs.exists(spark, self.lake.path("silver", self.name)):
            # A replayed batch must not be held against what it wrote before.
            known = self.stored(spark).where(F.col(BATCH) < batch_id)
            months = months.join(known, ["account_id", "month"], "left_anti")
        months.write.mode("overwrite").parquet(_batch_path(self.lake, self.name, batch_id))

    def stored(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(f"account_id long, month date, {BATCH} long").parquet(self.lake.path("silver", self.name))

    def silences(self, spark: SparkSession) -> DataFrame:
        """Every unbroken run of months without rows, from an account's first month to the ledger's latest."""
        months = self.stored(spark)
        latest = F.lit(months.agg(F.max("month")).first()[0]).cast("date")
        again = F.lead("month").over(Window.partitionBy("account_id").orderBy("month"))
        silent_from = F.add_months("month", 1)
        until = F.coalesce("active_again", F.add_months(latest, 1))
        return (months.withColumn("active_again", again).where(until > silent_from)
                .select("account_id", silent_from.alias("silent_from"),
                        F.months_between(until, silent_from).cast("bigint").alias("silent_months"), "active_again"))
