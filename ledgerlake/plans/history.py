"""What each delivery changed: versions of every record, and gaps in the ledger as it stood."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.ledger import start_balance
from ledgerlake.operators.cleaning import clean_rows
from ledgerlake.plans.bronze import cleaned_rows_sql
from ledgerlake.plans.common import publish, scratch_lake
from ledgerlake.session import checkpointed
from ledgerlake.sources.tables import read_source
from ledgerlake.specs import DELIVERY, LANDED_AT, TABLES, TableSpec, spec


def versions(cleaned: DataFrame, s: TableSpec) -> DataFrame:
    """Every version of each key's row, with the deliveries that it was valid for.

    ``cleaned`` holds cleaned rows with their lineage.  A row equal to the one delivered
    before it starts no version; a return to older content does.  One shuffle on
    the key serves all steps.
    """
    in_order = Window.partitionBy(s.key).orderBy(LANDED_AT, DELIVERY)
    before = F.lag(F.struct(*s.bronze_columns)).over(in_order)
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in sorted(s.bronze_columns)]))
    none = F.array().cast("array<string>")
    return (
        cleaned.withColumn("before", before)
        .withColumn("changed_columns", F.when(F.col("before").isNull(), none).otherwise(changed))
        .where(F.col("before").isNull() | (F.size("changed_columns") > 0))
        .select(F.row_number().over(in_order).alias("version"), F.col(DELIVERY).alias("from_delivery"),
                F.lead(DELIVERY).over(in_order).alias("to_delivery"), "changed_columns", *s.bronze_columns)
    )


def record_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write a history table per source table; returns the versions of all keys, without their content."""
    lake = scratch_lake(spark, "history")
    parts = []
    for table, s in TABLES.items():
        cleaned = clean_rows(read_source(spark, source_dir, table), s, keep_lineage=True)
        stored = publish(spark, versions(cleaned, s), lake, "silver", f"{table}_history")
        parts.append(stored.select(F.lit(table).alias("table_name"), F.col(s.key).cast("bigint").alias("key_value"),
                                   "version", "from_delivery", "to_delivery", "changed_columns"))
    return reduce(DataFrame.unionByName, parts)


def valid_rows(cleaned: DataFrame, times: list) -> DataFrame:
    """The ledger's row versions with ``since`` and ``until``: the deliveries (places in ``times``) that each is current for."""
    known = F.array(*[F.lit(t) for t in times])
    replaced = F.lead(LANDED_AT).over(Window.partitionBy("trans_id").orderBy(LANDED_AT))
    start = start_balance(F.col("balance"), F.col("amount"), F.col("type"))
    return (cleaned.withColumn("replaced", replaced).select(
        "account_id", "trans_id", "date", "balance", start.alias("start_balance"),
        F.size(F.filter(known, lambda t: t < F.col(LANDED_AT))).alias("since"),
        F.when(F.col("replaced").isNull(), len(times)).otherwise(
            F.size(F.filter(known, lambda t: t < F.col("replaced")))).alias("until")).where("since < until"))


def days_before(rows: pa.Table, deliveries: int) -> pa.Table:
    """For each day of one account, the latest earlier day with rows and the deliveries for which it is that.

    ``rows`` has ``date``, ``since`` and ``until``.  Days and deliveries span a table, in
    which each delivery's last day so far is carried down over the days it has no rows for.
    """
    dates, day = np.unique(rows["date"].to_numpy(), return_inverse=True)
    steps = np.zeros((len(dates), deliveries + 1), np.int64)
    np.add.at(steps, (day, rows["since"].to_numpy()), 1)
    np.add.at(steps, (day, rows["until"].to_numpy()), -1)
    held = np.cumsum(steps, axis=1)[:, :-1] > 0
    before = np.full(held.shape, -1)
    before[1:] = np.maximum.accumulate(np.where(held, np.arange(len(dates))[:, None], -1))[:-1]
    goes_on = held[:, 1:] & held[:, :-1] & (before[:, 1:] == before[:, :-1])
    apart = np.zeros((len(dates), 1), bool)
    at, first = np.nonzero(held & ~np.hstack([apart, goes_on]))
    end = np.nonzero(held & ~np.hstack([goes_on, apart]))[1] + 1
    earlier = before[at, first]
    return pa.table([pa.array(np.repeat(rows["account_id"][0].as_py(), len(at)), pa.int64()), pa.array(dates[at], pa.date32()),
                     pa.array(dates[earlier], pa.date32(), mask=earlier < 0), pa.array(first, pa.int32()), pa.array(end, pa.int32())],
                    names=["account_id", "date", "day_before", "first", "end"])


def unexplained_rows(rows: DataFrame, deliveries: int) -> DataFrame:
    """Rows and deliveries (``place``) for which no other row of that day, or of the account's day before, left the starting balance.

    No row is copied per delivery: rows and the balances they may start from carry
    the deliveries they hold for, and only gaps are laid out.  They meet by account, day
    and value, so a busy account spreads over many tasks.  One account's days, which the calendar
    bounds, are walked together.
    """
    rows = checkpointed(rows)
    days = rows.select("account_id", "date", "since", "until").distinct().groupBy("account_id").applyInArrow(
        lambda days: days_before(days, deliveries), "account_id long, date date, day_before date, first int, end int")
    # At most one entry per pair of deliveries, however many rows left the same balance.
    offers = rows.groupBy("account_id", "date", F.col("balance").alias("start_balance"), "since", "until").agg(
        F.min("trans_id").alias("low"), F.max("trans_id").alias("high")).groupBy("account_id", "date", "start_balance").agg(
        F.collect_list(F.struct("since", "until", "low", "high")).alias("offers"))
    earlier = offers.select("account_id", F.col("date").alias("day_before"), "start_balance", F.col("offers").alias("earlier"))
    none = F.array().cast(offers.schema["offers"].dataType)
    met = (rows.join(days, ["account_id", "date"]).withColumn("first", F.greatest("first", "since"))
           .withColumn("end", F.least("end", "until")).where("first < end")
           .join(offers, ["account_id", "date", "start_balance"], "left")
           .join(earlier, ["account_id", "day_before", "start_balance"], "left")
           .withColumn("offers", F.concat(F.coalesce("offers", none), F.coalesce("earlier", none))))

    def explained(first: Column, end: Column) -> Column:
        return F.exists("offers", lambda o: (o["since"] <= first) & (o["until"] >= end) & (
            (o["low"] != F.col("trans_id")) | (o["high"] != F.col("trans_id"))))

    opening = F.col("day_before").isNull() & F.coalesce(F.col("start_balance") == 0, F.lit(False))
    return (met.where(~opening & ~explained(F.col("first"), F.col("end")))
            .withColumn("place", F.explode(F.sequence("first", F.col("end") - 1)))
            .where(~explained(F.col("place"), F.col("place") + 1))
            .select("place", "trans_id", "account_id", "date", "start_balance"))


def ledger_gaps_by_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """After each delivery, the ledger rows whose starting balance no delivered row explains.

    Only the labels and landing times of the deliveries reach the driver.
    """
    cleaned = clean_rows(read_source(spark, source_dir, "trans"), spec("trans"), keep_lineage=True)
    order = [tuple(r) for r in cleaned.groupBy(DELIVERY).agg(F.max(LANDED_AT).alias("at")).orderBy("at", DELIVERY).collect()]
    labels = F.array(*[F.lit(label) for label, _ in order]).cast("array<string>")
    times = [at for _, at in order]
    gaps = unexplained_rows(valid_rows(cleaned, times or [datetime(1970, 1, 1)]), max(1, len(times)))
    return gaps.select(F.get(labels, F.col("place")).alias("delivery"), "trans_id", "account_id", "date", "start_balance")


# --- The same results in SQL, over the source tables -------------------------


def _history_sql(table: str) -> str:
    s = spec(table)
    changed = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in sorted(s.bronze_columns))
    return f"""
SELECT '{table}' AS table_name, {s.key} AS key_value, row_number() OVER v AS version, delivery AS from_delivery,
  lead(delivery) OVER v AS to_delivery, CASE WHEN n = 1 THEN [] ELSE changed END AS changed_columns
FROM (SELECT *, row_number() OVER w AS n, list_filter([{changed}], lambda x: x IS NOT NULL) AS changed
      FROM (SELECT DISTINCT * FROM ({cleaned_rows_sql(table)})) WINDOW w AS (PARTITION BY {s.key} ORDER BY landed_at))
WHERE n = 1 OR len(changed) > 0 WINDOW v AS (PARTITION BY {s.key} ORDER BY landed_at)
"""


RECORD_HISTORY_SQL = " UNION ALL ".join(f"({_history_sql(t)})" for t in TABLES)

LEDGER_GAPS_BY_DELIVERY_SQL = f"""
WITH labels AS (SELECT delivery, max(landed_at) AS landed_at FROM trans GROUP BY delivery),
ledger AS (
  SELECT DISTINCT * FROM (
    SELECT l.delivery, t.trans_id, t.account_id, t.date, t.balance,
      CASE WHEN t.type = 'credit' THEN t.balance - t.amount ELSE t.balance + t.amount END AS start_balance
    FROM labels l JOIN ({cleaned_rows_sql('trans')}) t ON t.landed_at <= l.landed_at
    QUALIFY rank() OVER (PARTITION BY l.delivery, t.trans_id ORDER BY t.landed_at DESC) = 1)),
days AS (
  SELECT *, lag(date) OVER (PARTITION BY delivery, account_id ORDER BY date) AS day_before
  FROM (SELECT DISTINCT delivery, account_id, date FROM ledger))
SELECT r.delivery, r.trans_id, r.account_id, r.date, r.start_balance
FROM ledger r JOIN days d ON r.delivery = d.delivery AND r.account_id = d.account_id AND r.date = d.date
WHERE NOT (d.day_before IS NULL AND r.start_balance = 0) AND NOT EXISTS (
  SELECT 1 FROM ledger o WHERE o.delivery = r.delivery AND o.account_id = r.account_id
    AND o.balance = r.start_balance AND o.trans_id <> r.trans_id AND (o.date = r.date OR o.date = d.day_before))
"""
