"""Months in which an account's monthly cash flow moved to another level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.breaks import level_starts
from ledgerlake.plans.gold import account_month_cash_flow


def flow_levels(panel: DataFrame) -> DataFrame:
    """The stretches of months between lasting changes of each account's net cash flow.

    An account's series is at most as long as the calendar, so it fits one row.
    """
    @F.pandas_udf("array<int>")
    def starts(series: pd.Series) -> pd.Series:
        return series.map(lambda cents: np.array(level_starts(np.asarray(cents)), np.int32))

    in_order = F.array_sort(F.collect_list(F.struct("month", (F.col("net_cash_flow") * 100).cast("bigint").alias("cents"))))
    series = panel.groupBy("account_id").agg(in_order.alias("months")).withColumn("starts", starts("months.cents"))
    ends = F.concat(F.slice("starts", F.lit(2), F.size("starts")), F.array(F.size("months")))
    each = series.select("account_id", "months", F.inline(F.arrays_zip(F.col("starts").alias("start"), ends.alias("end"))))
    stretch = each.select("account_id", F.slice("months", F.col("start") + 1, F.col("end") - F.col("start")).alias("months"))
    cents = F.aggregate("months.cents", F.lit(0).cast("bigint"), lambda a, b: a + b)
    return stretch.select(
        "account_id", F.col("months")[0]["month"].alias("from_month"), F.element_at("months", -1)["month"].alias("to_month"),
        F.size("months").cast("bigint").alias("months"), (cents.cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias("total_net_cash_flow"))


def account_flow_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each account's stretches of months with a steady level of net cash flow."""
    return flow_levels(account_month_cash_flow(spark, source_dir))
