"""Silver layer: the wide account model and the flagged transaction model.

``account_model`` starts from every bronze account row and left-joins, in
turn, the account's owner dispositions, the owners' client rows, the
branch district, the account's loans and the owners' cards.  Every match
adds a row, so several owners, loans or cards multiply an account's rows;
that is intended and the gold tables count those repeats.

``transaction_model`` is the bronze ledger plus ``last_of_day``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.ledger import DEFAULT_DEBIT_TYPES, MONTH_DEALT
from ledgerlake.operators.cleaning import parts_for, snake_case_columns
from ledgerlake.operators.closing import dealt_by_month, flag_day_closers
from ledgerlake.operators.joins import checked_broadcast
from ledgerlake.plans.bronze import BRONZE_SQL
from ledgerlake.plans.common import bronze_from_source, publish, scratch_lake
from ledgerlake.sources.lake import Lake
from ledgerlake.specs import AS_OF_DATE, GOOD_LOAN_STATUSES

ACCOUNT_MODEL_COLUMNS = (
    "account_id", "district_id_account", "frequency", "account_date", "disp_id", "client_id",
    "disp_type", "birth_number", "district_id_client", "gender", "birth_date", "district_id",
    "district_name", "region", "population", "village_count", "small_town_count",
    "medium_town_count", "large_town_count", "num_cities", "urban_ratio_pct", "avg_salary",
    "unemployment_rate_95", "unemployment_rate_96", "entrepreneurs_per_1k", "crimes_95",
    "crimes_96", "avg_salary_98", "loan_id", "loan_date", "amount", "duration", "payments",
    "status", "card_id", "type", "card_issue_date", "account_age_months",
    "owner_age_at_account_creation", "has_loan", "has_card", "loan_status_category",
)

# Disposition type of an account's owner; matched exactly.
OWNER_TYPE = "OWNER"
# Days per month and per year used for the account and owner ages.
DAYS_PER_MONTH = 30.4
DAYS_PER_YEAR = 365


def build_account_model(
    accounts: DataFrame,
    disp: DataFrame,
    clients: DataFrame,
    districts: DataFrame,
    loans: DataFrame,
    cards: DataFrame,
    as_of: str = AS_OF_DATE,
) -> DataFrame:
    """The wide account table from the six bronze tables (see module docstring)."""
    a = accounts.select(
        "account_id",
        F.col("district_id").alias("district_id_account"),
        "frequency",
        F.col("date").alias("account_date"),
    )
    owners = disp.where(F.col("type") == OWNER_TYPE).select(
        "disp_id", F.col("client_id").alias("o_client_id"),
        F.col("account_id").alias("o_account_id"), F.col("type").alias("disp_type"),
    )
    c = clients.select(
        F.col("client_id").alias("c_client_id"), "birth_number",
        F.col("district_id").alias("district_id_client"), "gender", "birth_date",
    )
    d = checked_broadcast(districts)
    ln = loans.select(
        "loan_id", F.col("account_id").alias("l_account_id"), F.col("date").alias("loan_date"),
        "amount", "duration", "payments", "status",
    )
    cd = cards.select(
        "card_id", F.col("disp_id").alias("k_disp_id"), "type",
        F.col("issued").alias("card_issue_date"),
    )
    m = (
        a.join(owners, a["account_id"] == owners["o_account_id"], "left")
        .join(c, F.col("o_client_id") == c["c_client_id"], "left")
        .join(d, F.col("district_id_account") == d["district_id"], "left")
        .join(ln, F.col("account_id") == ln["l_account_id"], "left")
        .join(cd, F.col("disp_id") == cd["k_disp_id"], "left")
    )
    derived = {
        "client_id": F.col("o_client_id"),
        "account_age_months": F.datediff(F.lit(as_of).cast("date"), F.col("account_date"))
        / F.lit(DAYS_PER_MONTH),
        "owner_age_at_account_creation": F.datediff(F.col("account_date"), F.col("birth_date"))
        / F.lit(float(DAYS_PER_YEAR)),
        "has_loan": F.col("loan_id").isNotNull(),
        "has_card": F.col("card_id").isNotNull(),
        "loan_status_category": F.when(F.col("status").isNull(), F.lit("none"))
        .when(F.col("status").isin(*GOOD_LOAN_STATUSES), F.lit("good"))
        .otherwise(F.lit("bad")),
    }
    # Published names are snake case, whatever the source headers were.
    return m.withColumns(derived).select(*ACCOUNT_MODEL_COLUMNS).transform(snake_case_columns)


def account_model_from(spark: SparkSession, bronze: dict[str, DataFrame]) -> DataFrame:
    return build_account_model(
        bronze["bank_account"], bronze["disp"], bronze["bank_client"],
        bronze["district"], bronze["loan"], bronze["card"],
    )


def transaction_model_from(
    ledger: DataFrame, debit_types: Iterable[str] = DEFAULT_DEBIT_TYPES
) -> DataFrame:
    return flag_day_closers(ledger, debit_types)


MODEL_INPUTS = ("bank_account", "disp", "bank_client", "district", "loan", "card")


def bronze_inputs(spark: SparkSession, source_dir: str, tables: Iterable[str]) -> dict[str, DataFrame]:
    return {t: bronze_from_source(spark, source_dir, t) for t in tables}


def stored_bronze(spark: SparkSession, lake: Lake, tables: Iterable[str]) -> dict[str, DataFrame]:
    tables = tuple(tables)
    lake.require(spark, "bronze", tables)
    return {t: lake.read(spark, "bronze", t) for t in tables}


def build_silver(spark: SparkSession, lake: Lake) -> DataFrame:
    """Build both silver tables from stored bronze; one row per table with its row count."""
    bronze = stored_bronze(spark, lake, MODEL_INPUTS + ("trans",))
    am = publish(spark, account_model_from(spark, bronze), lake, "silver", "account_model")
    # Dealt out once; a month's rows are stored together, so that monthly sums are nearly complete when read.
    ledger = dealt_by_month(bronze["trans"], parts_for(bronze["trans"]))
    tm = publish(spark, transaction_model_from(ledger).drop(MONTH_DEALT), lake, "silver",
                 "transaction_model", ("account_id", "date"))
    return spark.createDataFrame(
        [("account_model", am.count()), ("transaction_model", tm.count())],
        "table_name string, row_count bigint",
    )


def account_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write the silver account model from the source tables."""
    lake = scratch_lake(spark, "account-model")
    am = account_model_from(spark, bronze_inputs(spark, source_dir, MODEL_INPUTS))
    return publish(spark, am, lake, "silver", "account_model")


def transaction_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write the silver transaction model (ledger plus ``last_of_day``)."""
    lake = scratch_lake(spark, "transaction-model")
    tm = transaction_model_from(bronze_from_source(spark, source_dir, "trans"))
    return publish(spark, tm, lake, "silver", "transaction_model", ("account_id", "date"))


def build_silver_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land and clean the sources into bronze, then build and write both silver tables."""
    from ledgerlake.plans.bronze import build_bronze
    from ledgerlake.plans.layers import land_all

    lake = scratch_lake(spark, "silver-layer")
    land_all(spark, lake, source_dir)
    build_bronze(spark, lake)
    return build_silver(spark, lake)


# --- The same results in SQL, over the source tables -------------------------

ACCOUNT_MODEL_SQL = f"""
WITH a AS ({BRONZE_SQL['bank_account']}), dp AS ({BRONZE_SQL['disp']}),
cl AS ({BRONZE_SQL['bank_client']}), di AS ({BRONZE_SQL['district']}),
lo AS ({BRONZE_SQL['loan']}), ca AS ({BRONZE_SQL['card']})
SELECT a.account_id, a.district_id AS district_id_account, a.frequency, a.date AS account_date,
  o.disp_id, o.client_id, o.type AS disp_type, cl.birth_number, cl.district_id AS district_id_client,
  cl.gender, cl.birth_date, di.*,
  lo.loan_id, lo.date AS loan_date, lo.amount, lo.duration, lo.payments, lo.status,
  ca.card_id, ca.type, ca.issued AS card_issue_date,
  CAST(DATE '1998-12-31' - a.date AS DOUBLE) / 30.4 AS account_age_months,
  CAST(a.date - cl.birth_date AS DOUBLE) / 365 AS owner_age_at_account_creation,
  lo.loan_id IS NOT NULL AS has_loan, ca.card_id IS NOT NULL AS has_card,
  CASE WHEN lo.status IS NULL THEN 'none' WHEN lo.status IN ('A', 'C') THEN 'good' ELSE 'bad' END
    AS loan_status_category
FROM a
LEFT JOIN (SELECT * FROM dp WHERE type = 'OWNER') o ON a.account_id = o.account_id
LEFT JOIN cl ON o.client_id = cl.client_id
LEFT JOIN di ON a.district_id = di.district_id
LEFT JOIN lo ON a.account_id = lo.account_id
LEFT JOIN ca ON o.disp_id = ca.disp_id
"""

BUILD_SILVER_LAYER_SQL = f"""
SELECT 'account_model' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({ACCOUNT_MODEL_SQL})
UNION ALL
SELECT 'transaction_model', CAST(count(*) AS BIGINT) FROM ({BRONZE_SQL['trans']})
"""
