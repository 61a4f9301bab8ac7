"""Audit and analysis reports over the raw deliveries and the layered tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.dates import month_start
from ledgerlake.operators.joins import checked_broadcast
from ledgerlake.operators.panel import opening_months
from ledgerlake.operators.quality import (
    carried_columns,
    orphan_counts,
    raw_rules,
    repeated_keys,
    rule_failures,
)
from ledgerlake.operators.quantiles import exact_median, join_on_groups
from ledgerlake.plans.bronze import BRONZE_SQL, cleaned_rows_sql
from ledgerlake.plans.common import bronze_from_source, current_from_source, publish, scratch_lake
from ledgerlake.plans.gold import account_month_cash_flow, stored_profile
from ledgerlake.plans.gold_sql import (
    ACCOUNT_MONTH_CASH_FLOW_SQL,
    ACCOUNT_MONTHLY_PROFILE_SQL,
)
from ledgerlake.plans.silver import (
    ACCOUNT_MODEL_SQL,
    MODEL_INPUTS,
    account_model_from,
    bronze_inputs,
)
from ledgerlake.sources.tables import read_source
from ledgerlake.session import checkpointed
from ledgerlake.specs import (
    FREQUENCY_CODES,
    K_SYMBOL_CODES,
    TABLES,
    TRANS_OPERATION_CODES,
    TRANS_TYPE_CODES,
    spec,
)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def validate_raw_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failing rows per table, delivery, column and rule; the load itself is not stopped."""
    parts = []
    for table in TABLES:
        raw = read_source(spark, source_dir, table)
        parts.append(rule_failures(raw, table, raw_rules(spec(table), raw.columns)))
    return _union(parts)


def schema_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which columns each delivery of each table actually carries."""
    return _union([carried_columns(read_source(spark, source_dir, t), t) for t in TABLES])


# Foreign keys between the raw tables: (relation, child, key, parent, parent key).
RELATIONS = (
    ("disp.account_id->bank_account", "disp", "account_id", "bank_account", "account_id"),
    ("disp.client_id->bank_client", "disp", "client_id", "bank_client", "client_id"),
    ("card.disp_id->disp", "card", "disp_id", "disp", "disp_id"),
    ("loan.account_id->bank_account", "loan", "account_id", "bank_account", "account_id"),
    ("standing_order.account_id->bank_account", "standing_order", "account_id", "bank_account", "account_id"),
    ("trans.account_id->bank_account", "trans", "account_id", "bank_account", "account_id"),
    ("bank_account.district_id->district", "bank_account", "district_id", "district", "A1"),
    ("bank_client.district_id->district", "bank_client", "district_id", "district", "A1"),
)


def referential_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """References that point to no existing row, for every foreign key between raw tables."""
    return _union([
        orphan_counts(read_source(spark, source_dir, child), key,
                      read_source(spark, source_dir, parent), pkey, relation)
        for relation, child, key, parent, pkey in RELATIONS
    ])


# Opening months are broadcast to the ledger scan up to this many accounts.
OPENING_BROADCAST_ROWS = 1_000_000


def rows_outside_panel(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Ledger rows the panel ignores: unknown accounts, or months before every opening
    month of the account.

    The opening months (one row per account) are stored once; up to
    :data:`OPENING_BROADCAST_ROWS` accounts they are broadcast, so the ledger is
    never shuffled by account.  Beyond that the join shuffles and AQE splits a
    skewed account's partition across tasks.
    """
    opened = checked_broadcast(checkpointed(opening_months(accounts)), OPENING_BROADCAST_ROWS)
    joined = ledger.join(opened, "account_id", "left")
    reason = (
        F.when(F.col("opening_month").isNull(), F.lit("unknown_account"))
        .when(month_start(F.col("date")) < F.col("opening_month"), F.lit("before_opening"))
    )
    return joined.select("trans_id", "account_id", "date", "amount", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def ledger_rows_outside_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine the ledger rows the monthly panel ignores, into their own table."""
    lake = scratch_lake(spark, "quarantine")
    out = rows_outside_panel(
        bronze_from_source(spark, source_dir, "trans"),
        bronze_from_source(spark, source_dir, "bank_account"),
    )
    return publish(spark, out, lake, "silver", "ledger_quarantine")


def fanout_accounts(am: DataFrame, bronze: dict[str, DataFrame]) -> DataFrame:
    """Accounts with several account-model rows and the counts that explain them."""
    model = am.groupBy("account_id").agg(F.count(F.lit(1)).alias("model_rows")).where(
        F.col("model_rows") > 1
    )
    acc = bronze["bank_account"]
    account_rows = acc.groupBy("account_id").agg(F.count(F.lit(1)).alias("account_rows"))
    owners = bronze["disp"].where(F.col("type") == "OWNER")
    owner_rows = owners.groupBy("account_id").agg(F.count(F.lit(1)).alias("owner_rows"))
    districts = bronze["district"]
    district_rows = (
        acc.select("account_id", "district_id").distinct()
        .join(districts, "district_id", "inner")
        .groupBy("account_id").agg(F.count(F.lit(1)).alias("district_rows"))
    )
    loan_rows = bronze["loan"].groupBy("account_id").agg(F.count(F.lit(1)).alias("loan_rows"))
    card_rows = (
        owners.select("account_id", "disp_id").distinct()
        .join(bronze["card"], "disp_id", "inner")
        .groupBy("account_id").agg(F.count(F.lit(1)).alias("card_rows"))
    )
    out = model
    for part in (account_rows, owner_rows, district_rows, loan_rows, card_rows):
        out = out.join(part, "account_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "account_id", "model_rows",
        *[F.coalesce(c, zero).alias(c) for c in
          ("account_rows", "owner_rows", "district_rows", "loan_rows", "card_rows")],
    )


def fanout_accounts_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts whose rows multiply in the account model, with the reason counts."""
    bronze = bronze_inputs(spark, source_dir, MODEL_INPUTS)
    return fanout_accounts(account_model_from(spark, bronze), bronze)


def conflicting_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys that keep several different rows after bronze deduplication."""
    return _union([
        repeated_keys(bronze_from_source(spark, source_dir, t), spec(t).key, t) for t in TABLES
    ])


def bronze_dedupe_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows, bronze rows and the repeats the bronze load removed, per table."""
    parts = []
    for t in TABLES:
        raw = read_source(spark, source_dir, t).agg(F.count(F.lit(1)).alias("raw_rows"))
        bronze_rows = bronze_from_source(spark, source_dir, t).agg(F.count(F.lit(1))).scalar()
        parts.append(
            raw.select(
                F.lit(t).alias("table_name"), "raw_rows", bronze_rows.alias("bronze_rows"),
                (F.col("raw_rows") - bronze_rows).alias("removed_rows"),
            )
        )
    return _union(parts)


def owner_segment_indicators(profile: DataFrame) -> DataFrame:
    """Yearly regional indicators split by owner gender and age bucket."""
    groups = ["year", "region", "gender", "age_bucket"]
    base = profile.where(F.col("region").isNotNull()).withColumn("year", F.year("month"))
    activity = base.groupBy(*groups).agg(
        F.avg("transaction_count").alias("avg_transaction_count"),
        F.count_distinct("account_id").alias("active_account_count"),
        F.count(F.lit(1)).alias("account_months"),
    )
    med = exact_median(base, groups, "net_cash_flow", "median_net_cash_flow")
    return join_on_groups(activity, med, groups, "inner").select(
        *groups, "median_net_cash_flow", "avg_transaction_count", "active_account_count",
        "account_months",
    )


def regional_owner_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regional indicators per year, region, owner gender and age bucket."""
    _, _, _, profile = stored_profile(spark, source_dir, "owner-segments")
    return owner_segment_indicators(profile)


def account_regions(accounts: DataFrame, districts: DataFrame) -> DataFrame:
    """Distinct (account, region) pairs through the account rows' districts."""
    return (
        accounts.select("account_id", "district_id").distinct()
        .join(districts.select("district_id", "region").distinct(), "district_id", "inner")
        .select("account_id", "region").distinct()
    )


def region_flows(cash_flow: DataFrame, regions: DataFrame) -> DataFrame:
    rows = cash_flow.join(regions, "account_id", "inner")
    return rows.groupBy("month", "region").agg(
        F.sum("total_credits").cast("decimal(18,2)").alias("total_credits"),
        F.sum("total_debits").cast("decimal(18,2)").alias("total_debits"),
        F.sum("net_cash_flow").cast("decimal(18,2)").alias("net_cash_flow"),
        F.sum("transaction_count").alias("transaction_count"),
        F.count_distinct("account_id").alias("active_accounts"),
        F.count_distinct(F.when(F.col("transaction_count") > 0, F.col("account_id")))
        .alias("accounts_with_activity"),
    )


def monthly_region_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly cash flows and active accounts per region, one row per account-month."""
    regions = account_regions(
        bronze_from_source(spark, source_dir, "bank_account"),
        bronze_from_source(spark, source_dir, "district"),
    )
    return region_flows(account_month_cash_flow(spark, source_dir), regions)


def lifetime_summary(cash_flow: DataFrame) -> DataFrame:
    return cash_flow.groupBy("account_id").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count(F.lit(1)).alias("months"),
        F.count_if(F.col("transaction_count") > 0).alias("active_months"),
        F.sum("total_credits").cast("decimal(18,2)").alias("total_credits"),
        F.sum("total_debits").cast("decimal(18,2)").alias("total_debits"),
        F.sum("net_cash_flow").cast("decimal(18,2)").alias("net_cash_flow"),
        F.sum("transaction_count").alias("transaction_count"),
        F.max_by("end_of_month_balance", "month").alias("last_balance"),
    )


def account_lifetime_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each account over its whole panel life: span, activity, totals, latest balance."""
    return lifetime_summary(account_month_cash_flow(spark, source_dir))


# --- The same results in SQL, over the source tables -------------------------


def _validation_sql() -> str:
    date_ok = (
        "try_strptime(CASE WHEN CAST(substr({c}, 1, 2) AS INTEGER) >= 69 THEN '19' ELSE '20' END"
        " || substr({c}, 1, 6), '%Y%m%d') IS NOT NULL"
    )
    parts = []

    def add(table: str, column: str, rule: str, cond: str) -> None:
        parts.append(
            f"SELECT '{table}' AS table_name, delivery, '{column}' AS column_name, '{rule}' AS rule, "
            f"CAST(count(*) AS BIGINT) AS failing_rows FROM {table} WHERE {cond} GROUP BY delivery"
        )

    blank = "({c} IS NULL OR {c} = '' OR {c} = ' ')"
    for table, column in (("trans", "date"), ("bank_account", "date"), ("loan", "date"), ("card", "issued")):
        c = column
        valid = f"(regexp_matches(substr({c}, 1, 6), '^[0-9]{{6}}$') AND {date_ok.format(c=c)})"
        add(table, column, "bad_date", f"{c} IS NOT NULL AND {c} <> '' AND NOT {valid}")
        add(table, column, "missing_date", f"({c} IS NULL OR {c} = '')")
    add("district", "A12", "not_numeric", "A12 IS NOT NULL AND TRY_CAST(A12 AS DOUBLE) IS NULL")
    add("district", "A15", "not_numeric",
        "A15 IS NOT NULL AND (TRY_CAST(A15 AS DECIMAL(38,10)) IS NULL OR "
        "TRY_CAST(A15 AS DECIMAL(38,10)) <> floor(TRY_CAST(A15 AS DECIMAL(38,10))))")
    for table, column, codes in (
        ("trans", "type", TRANS_TYPE_CODES), ("trans", "operation", TRANS_OPERATION_CODES),
        ("trans", "k_symbol", K_SYMBOL_CODES), ("bank_account", "frequency", FREQUENCY_CODES),
        ("standing_order", "k_symbol", K_SYMBOL_CODES),
    ):
        listed = ", ".join(f"'{k}'" for k in codes)
        add(table, column, "unknown_code", f"NOT {blank.format(c=column)} AND {column} NOT IN ({listed})")
    for table, column in (
        ("trans", "bank"), ("bank_client", "birth_number"), ("disp", "type"), ("card", "type"),
        ("loan", "status"), ("district", "A2"), ("district", "A3"), ("standing_order", "bank_to"),
    ):
        add(table, column, "blank_text", blank.format(c=column))
    return " UNION ALL ".join(parts)


VALIDATE_RAW_DELIVERIES_SQL = _validation_sql()


def _drift_sql() -> str:
    parts = []
    for table, s in TABLES.items():
        cols = list(s.raw_columns)
        carried = ", ".join(f"CASE WHEN count({c}) > 0 THEN '{c}' END" for c in cols)
        missing = ", ".join(f"CASE WHEN count({c}) = 0 THEN '{c}' END" for c in cols)
        parts.append(
            f"SELECT '{table}' AS table_name, delivery, "
            f"list_sort(list_filter([{carried}], lambda x: x IS NOT NULL)) AS carried_columns, "
            f"list_sort(list_filter([{missing}], lambda x: x IS NOT NULL)) AS missing_columns, "
            f"CAST(count(*) AS BIGINT) AS row_count FROM {table} GROUP BY delivery"
        )
    return " UNION ALL ".join(parts)


SCHEMA_DRIFT_REPORT_SQL = _drift_sql()

REFERENTIAL_INTEGRITY_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{relation}' AS relation, CAST(count(*) AS BIGINT) AS child_rows,
  CAST(count(*) FILTER (WHERE c.{key} IS NOT NULL AND c.{key} NOT IN
       (SELECT {pkey} FROM {parent} WHERE {pkey} IS NOT NULL)) AS BIGINT) AS orphan_rows,
  CAST(count(DISTINCT c.{key}) FILTER (WHERE c.{key} IS NOT NULL AND c.{key} NOT IN
       (SELECT {pkey} FROM {parent} WHERE {pkey} IS NOT NULL)) AS BIGINT) AS orphan_keys
FROM {child} c"""
    for relation, child, key, parent, pkey in RELATIONS
)

LEDGER_ROWS_OUTSIDE_PANEL_SQL = f"""
WITH t AS ({BRONZE_SQL['trans']}),
op AS (SELECT account_id, min(CAST(date_trunc('month', date) AS DATE)) AS opening_month
       FROM ({BRONZE_SQL['bank_account']}) GROUP BY account_id)
SELECT t.trans_id, t.account_id, t.date, t.amount,
  CASE WHEN op.account_id IS NULL THEN 'unknown_account' ELSE 'before_opening' END AS reason
FROM t LEFT JOIN op ON t.account_id = op.account_id
WHERE op.account_id IS NULL OR CAST(date_trunc('month', t.date) AS DATE) < op.opening_month
"""

FANOUT_ACCOUNTS_REPORT_SQL = f"""
WITH am AS ({ACCOUNT_MODEL_SQL}), a AS ({BRONZE_SQL['bank_account']}), dp AS ({BRONZE_SQL['disp']}),
di AS ({BRONZE_SQL['district']}), lo AS ({BRONZE_SQL['loan']}), ca AS ({BRONZE_SQL['card']}),
m AS (SELECT account_id, count(*) AS model_rows FROM am GROUP BY account_id HAVING count(*) > 1)
SELECT m.account_id, CAST(m.model_rows AS BIGINT) AS model_rows,
  CAST((SELECT count(*) FROM a WHERE a.account_id = m.account_id) AS BIGINT) AS account_rows,
  CAST((SELECT count(*) FROM dp WHERE dp.account_id = m.account_id AND dp.type = 'OWNER') AS BIGINT)
    AS owner_rows,
  CAST((SELECT count(*) FROM di WHERE di.district_id IN
         (SELECT district_id FROM a WHERE a.account_id = m.account_id)) AS BIGINT) AS district_rows,
  CAST((SELECT count(*) FROM lo WHERE lo.account_id = m.account_id) AS BIGINT) AS loan_rows,
  CAST((SELECT count(*) FROM ca WHERE ca.disp_id IN
         (SELECT disp_id FROM dp WHERE dp.account_id = m.account_id AND dp.type = 'OWNER')) AS BIGINT)
    AS card_rows
FROM m
"""

CONFLICTING_KEY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({s.key} AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS versions "
    f"FROM ({BRONZE_SQL[t]}) GROUP BY {s.key} HAVING count(*) >= 2"
    for t, s in TABLES.items()
)

BRONZE_DEDUPE_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM {t}) AS BIGINT) AS raw_rows, "
    f"CAST((SELECT count(*) FROM ({BRONZE_SQL[t]})) AS BIGINT) AS bronze_rows, "
    f"CAST((SELECT count(*) FROM {t}) - (SELECT count(*) FROM ({BRONZE_SQL[t]})) AS BIGINT) AS removed_rows"
    for t in TABLES
)

REGIONAL_OWNER_SEGMENTS_SQL = f"""
SELECT CAST(year(month) AS INTEGER) AS year, region, gender, age_bucket,
  median(CAST(net_cash_flow AS DOUBLE)) AS median_net_cash_flow,
  avg(transaction_count) AS avg_transaction_count,
  CAST(count(DISTINCT account_id) AS BIGINT) AS active_account_count,
  CAST(count(*) AS BIGINT) AS account_months
FROM ({ACCOUNT_MONTHLY_PROFILE_SQL}) WHERE region IS NOT NULL GROUP BY ALL
"""

MONTHLY_REGION_FLOWS_SQL = f"""
WITH cf AS ({ACCOUNT_MONTH_CASH_FLOW_SQL}),
r AS (SELECT DISTINCT a.account_id, d.region FROM ({BRONZE_SQL['bank_account']}) a
      JOIN ({BRONZE_SQL['district']}) d ON a.district_id = d.district_id)
SELECT cf.month, r.region,
  CAST(sum(cf.total_credits) AS DECIMAL(18,2)) AS total_credits,
  CAST(sum(cf.total_debits) AS DECIMAL(18,2)) AS total_debits,
  CAST(sum(cf.net_cash_flow) AS DECIMAL(18,2)) AS net_cash_flow,
  CAST(sum(cf.transaction_count) AS BIGINT) AS transaction_count,
  CAST(count(DISTINCT cf.account_id) AS BIGINT) AS active_accounts,
  CAST(count(DISTINCT cf.account_id) FILTER (WHERE cf.transaction_count > 0) AS BIGINT)
    AS accounts_with_activity
FROM cf JOIN r ON cf.account_id = r.account_id GROUP BY ALL
"""

ACCOUNT_LIFETIME_SUMMARY_SQL = f"""
SELECT account_id, min(month) AS first_month, max(month) AS last_month,
  CAST(count(*) AS BIGINT) AS months,
  CAST(count(*) FILTER (WHERE transaction_count > 0) AS BIGINT) AS active_months,
  CAST(sum(total_credits) AS DECIMAL(18,2)) AS total_credits,
  CAST(sum(total_debits) AS DECIMAL(18,2)) AS total_debits,
  CAST(sum(net_cash_flow) AS DECIMAL(18,2)) AS net_cash_flow,
  CAST(sum(transaction_count) AS BIGINT) AS transaction_count,
  arg_max(end_of_month_balance, month) AS last_balance
FROM ({ACCOUNT_MONTH_CASH_FLOW_SQL}) GROUP BY account_id
"""


def standing_order_commitments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly amounts each account has committed to standing orders, by purpose.

    Uses the current row of every order (its latest delivery), so a corrected
    amount replaces the old one; orders of unknown accounts are kept.
    """
    orders = current_from_source(spark, source_dir, "standing_order")
    return orders.groupBy("account_id", F.col("k_symbol").alias("purpose")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("amount").cast("decimal(18,2)").alias("monthly_amount"),
    )


def overdraft_months(cash_flow: DataFrame) -> DataFrame:
    """Per account and year: panel months whose carried closing balance is negative."""
    return cash_flow.groupBy("account_id", F.year("month").alias("year")).agg(
        F.count(F.lit(1)).alias("months"),
        F.count_if(F.col("end_of_month_balance") < 0).alias("overdrawn_months"),
        F.min("end_of_month_balance").alias("lowest_balance"),
    )


def account_overdraft_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many months a year each account closed below zero, and its lowest close."""
    return overdraft_months(account_month_cash_flow(spark, source_dir))


STANDING_ORDER_COMMITMENTS_SQL = f"""
WITH cur AS (
  SELECT DISTINCT order_id, account_id, bank_to, account_to, amount, k_symbol FROM (
    SELECT *, rank() OVER (PARTITION BY order_id ORDER BY landed_at DESC) AS r
    FROM ({cleaned_rows_sql('standing_order')})) WHERE r = 1)
SELECT account_id, k_symbol AS purpose, CAST(count(*) AS BIGINT) AS orders,
  CAST(sum(amount) AS DECIMAL(18,2)) AS monthly_amount
FROM cur GROUP BY ALL
"""

ACCOUNT_OVERDRAFT_MONTHS_SQL = f"""
SELECT account_id, CAST(year(month) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS months,
  CAST(count(*) FILTER (WHERE end_of_month_balance < 0) AS BIGINT) AS overdrawn_months,
  min(end_of_month_balance) AS lowest_balance
FROM ({ACCOUNT_MONTH_CASH_FLOW_SQL}) GROUP BY ALL
"""
