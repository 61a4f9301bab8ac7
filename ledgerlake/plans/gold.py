"""Gold layer: the account-month profile, regional indicators and their samples.

``monthly_profile`` fills a panel of every account and calendar month from
the account's opening month on.  The calendar holds the months in which any
account has a ledger row.  Each panel row is repeated once per account-model
row of its account (several owners, loans or cards), carrying that row's
owner gender, age bucket and branch region.

``regional_summary`` groups profile rows by year and region.  Salary, loan
default rate and gold-card count are all-time regional values repeated in
every year.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.buckets import age_bucket
from ledgerlake.functions.ledger import DEFAULT_DEBIT_TYPES, MONTH_DEALT
from ledgerlake.operators import panel as P
from ledgerlake.operators.panel import account_panel, ledger_calendar, monthly_measures
from ledgerlake.operators.quantiles import approx_distinct, approx_median, exact_median
from ledgerlake.plans.common import bronze_from_source, cleaned_from_source, ledger_by_month, publish, scratch_lake
from ledgerlake.plans.silver import (
    MODEL_INPUTS,
    account_model_from,
    bronze_inputs,
    transaction_model_from,
)
from ledgerlake.sources.lake import Lake

PROFILE_COLUMNS = (
    "account_id", "month", "total_credits", "total_debits", "net_cash_flow", "transaction_count",
    "end_of_month_balance", "card_withdrawal_count", "made_loan_pmt", "gender", "age_bucket",
    "region",
)
CASH_FLOW_COLUMNS = PROFILE_COLUMNS[:7]
SAMPLE_ROWS = 100
GOLD_CARD_TYPE = "gold"
BAD_LOAN_CATEGORY = "bad"


def owner_segments(am: DataFrame) -> DataFrame:
    """One row per account-model row: the account's owner gender, age bucket and region."""
    return am.select(
        "account_id", "gender",
        age_bucket(F.col("owner_age_at_account_creation")).alias("age_bucket"), "region",
    )


def account_openings(am: DataFrame) -> DataFrame:
    return am.select("account_id", F.col("account_date").alias("date"))


def cash_flow_panel(
    tm: DataFrame, accounts: DataFrame, debit_types: Iterable[str] = DEFAULT_DEBIT_TYPES,
    gap_free: bool = False, ledger: DataFrame | None = None,
) -> DataFrame:
    """One row per (account, calendar month since opening): flows, counts and the
    carried closing balance.  ``accounts`` has ``account_id`` and opening ``date``.

    The calendar needs the dates of the ledger alone.  ``ledger`` gives them without
    the work behind ``tm``; a stored ``tm`` serves as well.
    """
    measures = monthly_measures(tm, debit_types, with_closing=True)
    return account_panel(accounts, measures, ledger_calendar(tm if ledger is None else ledger, gap_free))


def monthly_profile(
    tm: DataFrame, am: DataFrame, debit_types: Iterable[str] = DEFAULT_DEBIT_TYPES,
    gap_free: bool = False, ledger: DataFrame | None = None,
) -> DataFrame:
    panel = cash_flow_panel(tm, account_openings(am), debit_types, gap_free, ledger)
    return panel.join(owner_segments(am), "account_id", "inner").select(*PROFILE_COLUMNS)


def district_salaries(districts: DataFrame) -> DataFrame:
    """Population-weighted average salary per region over all district rows; a
    district with no salary still adds its population."""
    weighted = F.col("population").cast("double") * F.col("avg_salary").cast("double")
    return districts.groupBy("region").agg(
        F.try_divide(
            F.coalesce(F.sum(weighted), F.lit(0.0)), F.sum(F.col("population").cast("double"))
        ).alias("avg_sal")
    )


def regional_kpis(am: DataFrame, districts: DataFrame, loans_only: bool = False) -> DataFrame:
    """All-time indicators per region of the account model.

    The default rate divides bad-loan rows by all model rows of the region, or
    with ``loans_only`` by the rows that have a loan.
    """
    rows = am.where(F.col("region").isNotNull())
    if loans_only:
        rows = rows.where(F.col("has_loan"))
    kpis = rows.groupBy("region").agg(
        F.count(F.lit(1)).alias("model_rows"),
        F.count_if(F.col("type") == GOLD_CARD_TYPE).alias("gold_card_count"),
        F.count_if(F.col("loan_status_category") == BAD_LOAN_CATEGORY).alias("bad_rows"),
    ).withColumn(
        "loan_default_rate_pct",
        F.try_divide(F.col("bad_rows") * F.lit(100.0), F.col("model_rows")),
    )
    return kpis.join(district_salaries(districts), "region", "left")


def regional_summary(profile: DataFrame, am: DataFrame, districts: DataFrame) -> DataFrame:
    base = profile.where(F.col("region").isNotNull()).withColumn("year", F.year("month"))
    groups = ["year", "region"]
    activity = base.groupBy(*groups).agg(
        F.avg("transaction_count").alias("avg_transaction_count"),
        F.count_distinct("account_id").alias("active_account_count"),
    )
    med = exact_median(base, groups, "net_cash_flow", "median_net_cash_flow")
    kpis = regional_kpis(am, districts)
    return (
        activity.join(med, groups, "inner")
        .join(kpis, "region", "left")
        .select(
            "year", "region", "median_net_cash_flow", "avg_transaction_count",
            "active_account_count", "avg_sal", "loan_default_rate_pct", "gold_card_count",
        )
    )


def profile_sample(profile: DataFrame) -> DataFrame:
    """First rows in (account_id, month) order: a fixed extract, not a random sample."""
    return profile.orderBy("account_id", "month").limit(SAMPLE_ROWS)


def summary_sample(summary: DataFrame) -> DataFrame:
    return summary.orderBy("year", "region").limit(SAMPLE_ROWS)


GOLD_TABLES = (
    "account_monthly_profile", "regional_segment_summary",
    "sample_account_monthly_profile", "sample_regional_segment_summary",
)


def build_gold(spark: SparkSession, lake: Lake) -> DataFrame:
    """Build both gold tables and their samples from stored silver (and bronze districts)."""
    lake.require(spark, "silver", ("account_model", "transaction_model"))
    lake.require(spark, "bronze", ("district",))
    am = lake.read(spark, "silver", "account_model")
    tm = lake.read(spark, "silver", "transaction_model")
    profile = publish(spark, monthly_profile(tm, am), lake, "gold", "account_monthly_profile",
                      ("account_id", "month"))
    summary = publish(
        spark, regional_summary(profile, am, lake.read(spark, "bronze", "district")),
        lake, "gold", "regional_segment_summary",
    )
    p_sample = publish(spark, profile_sample(profile), lake, "samples", "sample_account_monthly_profile")
    s_sample = publish(spark, summary_sample(summary), lake, "samples", "sample_regional_segment_summary")
    counts = [
        (name, df.count())
        for name, df in zip(GOLD_TABLES, (profile, summary, p_sample, s_sample))
    ]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# --- Entry points over the source tables -------------------------------------


def _models(spark: SparkSession, source_dir: str, debit_types=DEFAULT_DEBIT_TYPES):
    bronze = bronze_inputs(spark, source_dir, MODEL_INPUTS)
    am = account_model_from(spark, bronze)
    tm = transaction_model_from(ledger_by_month(spark, source_dir), debit_types)
    return bronze, am, tm


def stored_profile(spark: SparkSession, source_dir: str, purpose: str):
    """Build and store silver and the monthly profile in a new lake; later steps read the
    stored profile instead of recomputing it."""
    lake = scratch_lake(spark, purpose)
    bronze, am, tm = _models(spark, source_dir)
    am = publish(spark, am, lake, "silver", "account_model")
    tm = publish(spark, tm.drop(MONTH_DEALT), lake, "silver", "transaction_model", ("account_id", "date"))
    profile = publish(spark, monthly_profile(tm, am), lake, "gold", "account_monthly_profile",
                      ("account_id", "month"))
    return lake, bronze, am, profile


def account_monthly_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gap-filled account-month panel with flows, counts, closing balance and owner segment."""
    lake = scratch_lake(spark, "profile")
    _, am, tm = _models(spark, source_dir)
    ledger = cleaned_from_source(spark, source_dir, "trans")
    return publish(spark, monthly_profile(tm, am, ledger=ledger), lake, "gold", "account_monthly_profile",
                   ("account_id", "month"))


def profile_cash_withdrawals_as_debits(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly profile where cash withdrawals count as debits, in the flows and in
    the closing-of-day test."""
    debit_types = ("debit", "cash withdrawal")
    lake = scratch_lake(spark, "profile-cash-debits")
    _, am, tm = _models(spark, source_dir, debit_types)
    ledger = cleaned_from_source(spark, source_dir, "trans")
    return publish(spark, monthly_profile(tm, am, debit_types, ledger=ledger), lake, "gold",
                   "account_monthly_profile_cash_debits", ("account_id", "month"))


def profile_full_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly profile over a gap-free calendar (every month between the first and
    last ledger month)."""
    lake = scratch_lake(spark, "profile-full-calendar")
    _, am, tm = _models(spark, source_dir)
    ledger = cleaned_from_source(spark, source_dir, "trans")
    return publish(spark, monthly_profile(tm, am, gap_free=True, ledger=ledger), lake, "gold",
                   "account_monthly_profile_full_calendar", ("account_id", "month"))


def regional_segment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly regional indicators, computed from the stored monthly profile."""
    lake, bronze, am, profile = stored_profile(spark, source_dir, "summary")
    return publish(spark, regional_summary(profile, am, bronze["district"]), lake, "gold",
                   "regional_segment_summary")


def gold_samples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the fixed 100-row samples of both gold tables; return the profile sample."""
    lake, bronze, am, profile = stored_profile(spark, source_dir, "samples")
    summary = publish(spark, regional_summary(profile, am, bronze["district"]), lake, "gold",
                      "regional_segment_summary")
    publish(spark, summary_sample(summary), lake, "samples", "sample_regional_segment_summary")
    return publish(spark, profile_sample(profile), lake, "samples", "sample_account_monthly_profile")


def build_gold_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land, build bronze and silver, then build and write the gold tables and samples."""
    from ledgerlake.plans.bronze import build_bronze
    from ledgerlake.plans.layers import land_all
    from ledgerlake.plans.silver import build_silver

    lake = scratch_lake(spark, "gold-layer")
    land_all(spark, lake, source_dir)
    build_bronze(spark, lake)
    build_silver(spark, lake)
    return build_gold(spark, lake)


def account_month_cash_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each account's cash flow and closing balance in every month since it opened."""
    ledger = ledger_by_month(spark, source_dir)
    accounts = bronze_from_source(spark, source_dir, "bank_account")
    dated = cleaned_from_source(spark, source_dir, "trans")
    return cash_flow_panel(transaction_model_from(ledger), accounts, ledger=dated).select(*CASH_FLOW_COLUMNS)


def account_month_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every account-month the panel holds, with the account's opening month."""
    ledger = cleaned_from_source(spark, source_dir, "trans")
    accounts = bronze_from_source(spark, source_dir, "bank_account")
    return P.account_month_spine(accounts, ledger_calendar(ledger))


def monthly_account_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger totals per account and month, before the panel join."""
    return monthly_measures(ledger_by_month(spark, source_dir))


def account_owner_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct owner segments (gender, age bucket, region) per account."""
    _, am, _ = _models(spark, source_dir)
    return owner_segments(am).distinct()


def regional_account_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-time regional salary, default rate and gold-card count."""
    bronze = bronze_inputs(spark, source_dir, MODEL_INPUTS)
    am = account_model_from(spark, bronze)
    return regional_kpis(am, bronze["district"]).select(
        "region", "avg_sal", "model_rows", "gold_card_count", "bad_rows", "loan_default_rate_pct"
    )


def default_rate_over_loans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regional default rate over the model rows that have a loan."""
    bronze = bronze_inputs(spark, source_dir, MODEL_INPUTS)
    am = account_model_from(spark, bronze)
    regions = am.where(F.col("region").isNotNull()).select("region").distinct()
    loans = regional_kpis(am, bronze["district"], loans_only=True)
    return regions.join(loans, "region", "left").select(
        "region",
        F.coalesce("model_rows", F.lit(0).cast("bigint")).alias("loan_rows"),
        F.coalesce("bad_rows", F.lit(0).cast("bigint")).alias("bad_rows"),
        "loan_default_rate_pct",
    )


def _profile_groups(spark: SparkSession, source_dir: str, purpose: str) -> DataFrame:
    _, _, _, profile = stored_profile(spark, source_dir, purpose)
    return profile.where(F.col("region").isNotNull()).withColumn("year", F.year("month"))


def approx_median_net_cash_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regional yearly median net flow from a bounded-memory sketch (rank error 0.01%)."""
    base = _profile_groups(spark, source_dir, "approx-median")
    return approx_median(base, ["year", "region"], "net_cash_flow", "approx_median_net_cash_flow")


def approx_active_account_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct active accounts per year and region from a HyperLogLog++ sketch."""
    base = _profile_groups(spark, source_dir, "approx-active")
    return approx_distinct(base, ["year", "region"], "account_id", "approx_active_account_count")
