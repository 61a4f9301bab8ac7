"""Loans beside what the bank knew of their accounts before granting them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.operators.cleaning import clean_rows
from ledgerlake.operators.logistic import LogisticModel, fit_logistic
from ledgerlake.plans.bronze import cleaned_rows_sql
from ledgerlake.plans.common import current_from_source
from ledgerlake.plans.current import ACCOUNT_LATEST_SQL, DISTRICT_LATEST_SQL, LOAN_LATEST_SQL, TRANS_LATEST_UPSERT_SQL
from ledgerlake.plans.ledger import DAILY_CLOSING_BALANCE_SQL, daily_closing_balance
from ledgerlake.session import checkpointed
from ledgerlake.sources.tables import read_source
from ledgerlake.specs import GOOD_LOAN_STATUSES, LANDED_AT, MISSING_DATE, spec


def risk_history(loans: DataFrame, ledger: DataFrame, closings: DataFrame) -> DataFrame:
    """Each dated loan with its outcome and its account's activity on earlier days only.

    The ledger is summed per account and day before it meets the loans, so a busy
    account brings at most one row a day to each of its loans.
    """
    def total(kind: str) -> Column:
        return F.sum(F.when(F.col("type") == kind, F.col("amount")))

    flows = ledger.groupBy("account_id", "date").agg(
        F.count(F.lit(1)).alias("rows"), total("credit").alias("credits"), total("debit").alias("debits"))
    days = (flows.join(closings.select("account_id", "date", "closing_balance"), ["account_id", "date"], "full")
            .withColumnRenamed("account_id", "of_account"))
    dated = loans.where(F.col("date") != F.lit(MISSING_DATE).cast("date")).withColumnRenamed("date", "loan_date")
    outcome = F.when(F.col("status").isin(*GOOD_LOAN_STATUSES), "good").otherwise("bad")
    kept = ["loan_id", "account_id", "loan_date", "amount", "duration", "payments", "status"]
    closed = F.when(F.col("closing_balance").isNotNull(), F.col("date"))
    nothing = F.lit(0).cast("decimal(18,2)")
    return (
        dated.join(days, (F.col("account_id") == F.col("of_account")) & (F.col("date") < F.col("loan_date")), "left")
        .groupBy(*kept).agg(
            F.min(F.when(F.col("rows") > 0, F.col("date"))).alias("first_day"),
            F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("prior_transactions"),
            F.coalesce(F.sum("credits").cast("decimal(18,2)"), nothing).alias("prior_credits"),
            F.coalesce(F.sum("debits").cast("decimal(18,2)"), nothing).alias("prior_debits"),
            F.max_by("closing_balance", closed).alias("last_balance"),
            F.min("closing_balance").alias("lowest_balance"))
        .select(*kept, outcome.alias("outcome"), F.datediff("loan_date", "first_day").alias("history_days"),
                "prior_transactions", "prior_credits", "prior_debits", "last_balance", "lowest_balance")
    )


def loan_risk_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every current loan with its outcome and its account's history before the loan."""
    return risk_history(current_from_source(spark, source_dir, "loan"), current_from_source(spark, source_dir, "trans"),
                        daily_closing_balance(spark, source_dir))


HISTORY = ("history_days", "prior_transactions", "prior_credits", "prior_debits", "last_balance", "lowest_balance")
# Finished loans were paid (A) or not (B); running ones are in order (C) or in debt (D).
FINISHED = ("A", "B")
RUNNING = ("C", "D")


def default_scores(history: DataFrame) -> DataFrame:
    """How likely each loan is to turn bad, learnt from the finished ones.

    ``history`` has the columns of :func:`risk_history` and should be stored: it is read
    once per fitting step.  Amounts enter by the order of their size; a missing history
    column counts as zero and says so in a column of its own.  If all finished loans ended
    alike, that is every loan's probability; without finished loans it is null.
    """
    def size(c: str) -> Column:
        value = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        return F.signum(value) * F.log1p(F.abs(value))

    inputs = {c: size(c) for c in ("amount", "duration", "payments", *HISTORY)}
    inputs |= {f"no_{c}": F.col(c).isNull().cast("double") for c in ("history_days", "last_balance")}
    known = history.where(F.col("status").isin(*FINISHED, *RUNNING)).select(
        "loan_id", "status", F.col("status").isin(*FINISHED).alias("learned_from"), *[x.alias(f"x_{c}") for c, x in inputs.items()])
    finished = known.where("learned_from").withColumn("bad", F.col("status") == "B")
    model = fit_logistic(finished, [f"x_{c}" for c in inputs], "bad")
    chance = model.probability if isinstance(model, LogisticModel) else F.lit(model).cast("double")
    return known.select("loan_id", "status", "learned_from", chance.alias("default_probability"))


def loan_default_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every running and finished loan with its estimated chance of turning bad."""
    return default_scores(checkpointed(loan_risk_history(spark, source_dir)))


def followed_loans(delivered: DataFrame) -> DataFrame:
    """How long each loan was seen: account_id, months, and whether it turned bad then.

    ``delivered`` has every delivery's cleaned loans with their landing times.  A loan is
    followed until the first delivery that calls it bad, or else until the latest one.
    """
    latest = delivered.agg(F.max(LANDED_AT)).first()[0]
    seen = F.struct(LANDED_AT, "date", "duration", "account_id")
    is_bad = ~F.coalesce(F.col("status").isin(*GOOD_LOAN_STATUSES), F.lit(False))
    loans = delivered.groupBy("loan_id").agg(F.min(F.when(is_bad, seen)).alias("bad"), F.max(seen).alias("last")).select(
        F.coalesce("bad", "last").alias("x"), F.col("bad").isNotNull().alias("bad"),
        F.coalesce(F.col("bad")[LANDED_AT], F.lit(latest)).alias("until"))

    def month_number(c: str) -> Column:
        return F.year(c) * 12 + F.month(c)

    months = F.least(F.greatest(month_number("until") - month_number("x.date"), F.lit(0)), F.col("x.duration"))
    return loans.where(F.col("x.date") != F.lit(MISSING_DATE).cast("date")).select(
        "x.account_id", months.cast("bigint").alias("months"), "bad")


def survival(followed: DataFrame, groups: list[str]) -> DataFrame:
    """The product-limit estimate per group: of the loans still followed, the share that stays good.

    Loans are counted per group and month first, so the running totals see a few hundred rows a group.
    """
    ends = followed.groupBy(*groups, "months").agg(F.count(F.lit(1)).alias("ended"), F.count_if("bad").alias("turned_bad"))
    by_group = Window.partitionBy(*groups)
    at_risk = ends.withColumn("at_risk", F.sum("ended").over(by_group.orderBy(F.desc("months"))))
    stays = F.product(1 - F.col("turned_bad") / F.col("at_risk")).over(by_group.orderBy("months"))
    return at_risk.select(*groups, "months", "at_risk", "turned_bad", stays.alias("share_good"))


def loan_survival_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long the loans of each region stay good; running loans count for as long as they were seen."""
    delivered = clean_rows(read_source(spark, source_dir, "loan"), spec("loan"), keep_lineage=True)
    regions = current_from_source(spark, source_dir, "bank_account").join(
        current_from_source(spark, source_dir, "district"), "district_id", "left").select("account_id", "region")
    return survival(followed_loans(delivered).join(regions, "account_id", "left"), ["region"])


LOAN_SURVIVAL_BY_REGION_SQL = f"""
WITH v AS (SELECT *, status IS NULL OR status NOT IN ('A', 'C') AS bad FROM ({cleaned_rows_sql('loan')})),
x AS (
  SELECT loan_id, bool_or(bad) AS bad,
    CASE WHEN bool_or(bad) THEN min(landed_at) FILTER (WHERE bad) ELSE max(landed_at) END AS valid_from,
    CASE WHEN bool_or(bad) THEN min(landed_at) FILTER (WHERE bad) ELSE (SELECT max(landed_at) FROM loan) END AS until
  FROM v GROUP BY loan_id),
f AS (
  SELECT DISTINCT x.loan_id, x.bad, v.account_id,
    least(greatest(date_diff('month', v.date, CAST(x.until AS DATE)), 0), v.duration) AS months
  FROM x JOIN v ON v.loan_id = x.loan_id AND v.landed_at = x.valid_from WHERE v.date <> DATE '1900-01-01'),
e AS (
  SELECT d.region, f.months, count(*) AS ended, count(*) FILTER (WHERE f.bad) AS turned_bad
  FROM f LEFT JOIN ({ACCOUNT_LATEST_SQL}) a ON f.account_id = a.account_id
  LEFT JOIN ({DISTRICT_LATEST_SQL}) d ON a.district_id = d.district_id GROUP BY ALL),
r AS (SELECT *, sum(ended) OVER (PARTITION BY region ORDER BY months DESC) AS at_risk FROM e)
SELECT region, months, at_risk, turned_bad,
  product(1 - turned_bad / at_risk) OVER (PARTITION BY region ORDER BY months) AS share_good FROM r
"""

LOAN_RISK_HISTORY_SQL = f"""
WITH l AS (SELECT * FROM ({LOAN_LATEST_SQL}) WHERE date <> DATE '1900-01-01'),
t AS (
  SELECT l.loan_id, min(t.date) AS first_day, count(*) AS n, sum(t.amount) FILTER (WHERE t.type = 'credit') AS credits,
    sum(t.amount) FILTER (WHERE t.type = 'debit') AS debits
  FROM l JOIN ({TRANS_LATEST_UPSERT_SQL}) t ON t.account_id = l.account_id AND t.date < l.date GROUP BY l.loan_id),
b AS (
  SELECT l.loan_id, arg_max(c.closing_balance, c.date) AS last_balance, min(c.closing_balance) AS lowest_balance
  FROM l JOIN ({DAILY_CLOSING_BALANCE_SQL}) c ON c.account_id = l.account_id AND c.date < l.date GROUP BY l.loan_id)
SELECT l.loan_id, l.account_id, l.date AS loan_date, l.amount, l.duration, l.payments, l.status,
  CASE WHEN l.status IN ('A', 'C') THEN 'good' ELSE 'bad' END AS outcome, l.date - t.first_day AS history_days,
  coalesce(t.n, 0) AS prior_transactions, coalesce(t.credits, 0) AS prior_credits, coalesce(t.debits, 0) AS prior_debits,
  b.last_balance, b.lowest_balance
FROM l LEFT JOIN t ON l.loan_id = t.loan_id LEFT JOIN b ON l.loan_id = b.loan_id
"""
