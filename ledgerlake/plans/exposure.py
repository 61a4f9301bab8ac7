"""Joint exposure: clients linked through shared accounts, and the loans they run together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.components import components
from ledgerlake.plans.common import bronze_from_source, current_from_source
from ledgerlake.plans.current import LOAN_LATEST_SQL
from ledgerlake.plans.flows import money
from ledgerlake.plans.loans import RUNNING
from ledgerlake.session import stored
from ledgerlake.sources.tables import read_source, source_path


def client_groups(rights: DataFrame, loans: DataFrame) -> DataFrame:
    """Each client's group, with the group's clients, accounts and running loans.

    ``rights`` has client_id and account_id.  Every client is linked to the smallest client of
    each of its accounts, so an account shared by many gives as many links, not all pairs.
    """
    rights = stored(rights.select("client_id", "account_id").distinct(), "rights")
    holders = rights.groupBy("account_id").agg(F.min("client_id").alias("holder"))
    roots = components(rights.join(holders, "account_id").select("client_id", "holder"))

    def grouped(rows: DataFrame, client: str) -> DataFrame:
        return rows.join(roots, rows[client] == roots["node"], "left").withColumn("group_id", F.coalesce("root", client))

    clients = grouped(rights.select("client_id").distinct(), "client_id").select("client_id", "group_id")
    running = loans.where(F.col("status").isin(*RUNNING)).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("amount").alias("amount"))
    accounts = grouped(holders.join(running, "account_id", "left"), "holder").groupBy("group_id").agg(
        F.count(F.lit(1)).alias("group_accounts"), F.coalesce(F.sum("loans"), F.lit(0)).alias("running_loans"),
        money(F.coalesce(F.sum("amount"), F.lit(0))).alias("running_amount"))
    sizes = clients.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_clients"))
    return clients.join(sizes.join(accounts, "group_id"), "group_id").select(
        "client_id", "group_id", "group_clients", "group_accounts", "running_loans", "running_amount")


def connected_client_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clients who hold, or have a mandate for, the same accounts, however indirectly."""
    held, mandates = [df.select("client_id", "account_id") for df in (
        read_source(spark, source_dir, "disp"), spark.read.parquet(source_path(source_dir, "mandate")))]
    known = bronze_from_source(spark, source_dir, "bank_account").select("account_id")
    return client_groups(held.unionByName(mandates).join(known, "account_id", "left_semi"),
                         current_from_source(spark, source_dir, "loan"))


CONNECTED_CLIENT_GROUPS_SQL = f"""
WITH RECURSIVE r AS (
  SELECT client_id, account_id FROM (SELECT client_id, account_id FROM disp UNION SELECT client_id, account_id FROM mandate)
  WHERE account_id IN (SELECT account_id FROM bank_account)),
met AS (SELECT DISTINCT a.client_id, b.client_id AS other FROM r a JOIN r b ON a.account_id = b.account_id),
reached AS (
  SELECT client_id, client_id AS other FROM r
  UNION SELECT reached.client_id, met.other FROM reached JOIN met ON reached.other = met.client_id),
g AS (SELECT client_id, min(other) AS group_id FROM reached GROUP BY client_id),
a AS (SELECT DISTINCT g.group_id, r.account_id FROM r JOIN g ON r.client_id = g.client_id),
l AS (
  SELECT a.group_id, count(DISTINCT a.account_id) AS group_accounts, count(x.loan_id) AS running_loans,
    coalesce(sum(x.amount), 0) AS running_amount
  FROM a LEFT JOIN ({LOAN_LATEST_SQL}) x ON x.account_id = a.account_id AND x.status IN ('C', 'D') GROUP BY a.group_id)
SELECT g.client_id, g.group_id, count(*) OVER (PARTITION BY g.group_id) AS group_clients,
  l.group_accounts, l.running_loans, l.running_amount FROM g JOIN l ON g.group_id = l.group_id
"""
