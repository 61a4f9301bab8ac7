"""Streaming entry points over the source tables.

Each entry point replays the source deliveries as they arrived: the
deliveries of all tables are landed in landing-time order, and after each
landing the streams are started, run until they have caught up, and
stopped again.  Every later run resumes from its checkpoint, so the result
also shows that stops and restarts neither lose nor repeat rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.plans.common import bronze_from_source, scratch_lake
from ledgerlake.plans.gold_sql import monthly_measures_sql
from ledgerlake.plans.bronze import BRONZE_SQL, cleaned_rows_sql
from ledgerlake.sources.lake import Lake
from ledgerlake.sources.raw import land
from ledgerlake.sources.tables import read_resent, read_source
from ledgerlake.specs import DELIVERY, LANDED_AT, TABLES, spec
from ledgerlake.streaming.deliveries import BronzeAppender, bronze_from_stream, run_until_caught_up
from ledgerlake.streaming.derived import ActiveMonths, ClosingFlagRefresher, MonthlyFlowDeltas
from ledgerlake.streaming.refresh import DeliveryReplacer, refresh_changes, refreshed_bronze

# Files per micro-batch: bounds the work of one batch when many files arrive at once.
FILES_PER_BATCH = 1000


def arrival_order(spark: SparkSession, source_dir: str, tables: Iterable[str]) -> list[str]:
    """Delivery labels of the given tables in landing order (one small row per label)."""
    firsts = None
    for t in tables:
        part = read_source(spark, source_dir, t).groupBy(DELIVERY).agg(F.min(LANDED_AT).alias("at"))
        firsts = part if firsts is None else firsts.unionByName(part)
    ordered = firsts.groupBy(DELIVERY).agg(F.min("at").alias("at")).orderBy("at", DELIVERY)
    return [r[DELIVERY] for r in ordered.collect()]


def replay_deliveries(
    spark: SparkSession,
    lake: Lake,
    source_dir: str,
    tables: Iterable[str],
    after_landing: Callable[[str], None],
) -> None:
    """Land each delivery of ``tables`` in turn and call ``after_landing(label)``."""
    tables = list(tables)
    sources = {t: read_source(spark, source_dir, t) for t in tables}
    for label in arrival_order(spark, source_dir, tables):
        for t in tables:
            land(spark, lake, t, sources[t].where(F.col(DELIVERY) == label), force=True,
                 deliveries=[label])
        after_landing(label)


def _catch_up(spark: SparkSession, lake: Lake, table: str, handler, name: str) -> None:
    run_until_caught_up(spark, lake, table, handler, name, FILES_PER_BATCH)


def stream_new_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the bronze ledger current as deliveries arrive; returns the streamed bronze ledger."""
    lake = scratch_lake(spark, "stream-ledger")
    handler = BronzeAppender(lake, "trans")
    replay_deliveries(spark, lake, source_dir, ["trans"],
                      lambda _: _catch_up(spark, lake, "trans", handler, "bronze_trans"))
    return bronze_from_stream(spark, lake, "trans")


def stream_changing_deliveries(spark: SparkSession, table: str, deliveries: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Land each delivery (label and rows) in turn and let the stream catch up, stopping it in between.

    Deliveries may differ in their columns; returns the streamed bronze table with all of them.
    """
    lake = scratch_lake(spark, f"stream-{table}-columns")
    for label, rows in deliveries:
        land(spark, lake, table, rows, deliveries=[label])
        _catch_up(spark, lake, table, BronzeAppender(lake, table), f"bronze_{table}_columns")
    return bronze_from_stream(spark, lake, table)


def stream_all_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """One restartable stream per table into bronze; returns the final bronze sizes."""
    lake = scratch_lake(spark, "stream-all")
    handlers = {t: BronzeAppender(lake, t) for t in TABLES}

    def catch_up_all(_: str) -> None:
        for t, h in handlers.items():
            _catch_up(spark, lake, t, h, f"bronze_{t}")

    replay_deliveries(spark, lake, source_dir, TABLES, catch_up_all)
    counts = [(t, bronze_from_stream(spark, lake, t).count()) for t in TABLES]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def stream_account_month_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly credit, debit and count totals per account, kept current by the ledger stream."""
    lake = scratch_lake(spark, "stream-flows")
    flows = MonthlyFlowDeltas(lake)
    handler = BronzeAppender(lake, "trans", after=[flows])
    replay_deliveries(spark, lake, source_dir, ["trans"],
                      lambda _: _catch_up(spark, lake, "trans", handler, "bronze_trans_flows"))
    return flows.current(spark)


def stream_daily_closing_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closing-of-day flags kept current by the ledger stream; late rows revise their day."""
    lake = scratch_lake(spark, "stream-flags")
    flags = ClosingFlagRefresher(lake)
    handler = BronzeAppender(lake, "trans", after=[flags])
    replay_deliveries(spark, lake, source_dir, ["trans"],
                      lambda _: _catch_up(spark, lake, "trans", handler, "bronze_trans_flags"))
    return flags.current(spark)


def stream_dormant_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """When accounts fell silent and became active again, kept current by the ledger stream."""
    lake = scratch_lake(spark, "stream-dormant")
    months = ActiveMonths(lake)
    handler = BronzeAppender(lake, "trans", after=[months])
    replay_deliveries(spark, lake, source_dir, ["trans"],
                      lambda _: _catch_up(spark, lake, "trans", handler, "bronze_trans_dormant"))
    return months.silences(spark)


def stream_forced_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream all tables into bronze, then let deliveries sent again replace their earlier rows.

    Returns per table its final bronze rows, and the rows removed and added by the refresh.
    """
    lake = scratch_lake(spark, "stream-refresh")

    def catch_up(tables: Iterable[str]) -> None:
        for t in tables:
            _catch_up(spark, lake, t, DeliveryReplacer(lake, t), f"bronze_{t}_refresh")

    replay_deliveries(spark, lake, source_dir, TABLES, lambda _: catch_up(TABLES))
    again = {t: rows for t in TABLES if (rows := read_resent(spark, source_dir, t)) is not None}
    for t, rows in again.items():
        land(spark, lake, t, rows, force=True)
    catch_up(again)
    return reduce(DataFrame.unionByName, [
        refresh_changes(bronze_from_source(spark, source_dir, t), refreshed_bronze(spark, lake, t), t) for t in TABLES])


# --- The same results in SQL, over the source tables -------------------------

STREAM_ACCOUNT_MONTH_FLOWS_SQL = f"""
SELECT account_id, month, total_credits, total_debits, net_cash_flow, transaction_count
FROM ({monthly_measures_sql(BRONZE_SQL['trans'])})
"""

STREAM_DORMANT_ACCOUNTS_SQL = f"""
WITH m AS (
  SELECT DISTINCT account_id, date_trunc('month', date) AS month FROM ({BRONZE_SQL['trans']}) WHERE date <> DATE '1900-01-01'),
n AS (SELECT *, lead(month) OVER (PARTITION BY account_id ORDER BY month) AS again FROM m)
SELECT account_id, CAST(month + INTERVAL 1 MONTH AS DATE) AS silent_from,
  date_diff('month', month, coalesce(again, (SELECT max(month) + INTERVAL 1 MONTH FROM m))) - 1 AS silent_months,
  CAST(again AS DATE) AS active_again
FROM n WHERE silent_months > 0
"""


def _forced_refresh_sql(table: str) -> str:
    """Every table but the dispositions has one delivery sent again."""
    stands = table if table == "disp" else (
        f"(SELECT * FROM {table} WHERE delivery NOT IN (SELECT delivery FROM {table}_resent)"
        f" UNION ALL BY NAME SELECT * FROM {table}_resent)")
    before = BRONZE_SQL[table]
    after = f"SELECT DISTINCT {', '.join(spec(table).bronze_columns)} FROM ({cleaned_rows_sql(table, stands)})"
    return f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM ({after})) AS row_count,
  (SELECT count(*) FROM (({before}) EXCEPT ({after}))) AS removed_rows,
  (SELECT count(*) FROM (({after}) EXCEPT ({before}))) AS added_rows"""


STREAM_FORCED_REFRESH_SQL = " UNION ALL ".join(_forced_refresh_sql(t) for t in TABLES)
