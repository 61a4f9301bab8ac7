"""Text files with awkward cells, streams that gain a column, panels by delivery, and loan scores."""

from __future__ import annotations

import gzip
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.logistic import fit_logistic
from ledgerlake.plans import loans
from ledgerlake.sources.tables import read_source
from ledgerlake.streaming.jobs import stream_changing_deliveries


def write(folder: str, name: str, text: str) -> None:
    with (gzip.open if name.endswith(".gz") else open)(os.path.join(folder, name), "wt", newline="", encoding="utf-8") as fh:
        fh.write(text)


@pytest.mark.parametrize("suffix", ["csv", "csv.gz"])
def test_text_files_keep_every_cell(spark, suffix):
    folder = tempfile.mkdtemp(prefix="files-")
    # Made-up orders: separators, quotes and line breaks within text, columns in another order.
    write(folder, f"standing_order.V1.{suffix}", 'order_id;account_id;bank_to;account_to;amount;k_symbol\n'
          '1;10;"A;B";5;1.5;"say ""hi""\nnext; line"\n2;10;"NA";NA;N/A;\n3;10;"";7;nan;"\r\n"\n')
    write(folder, f"standing_order.V2.{suffix}", 'k_symbol;order_id;amount;account_id;bank_to\n" x ";4;2.5;11;"\\"\n')
    got = {r["order_id"]: r for r in read_source(spark, folder, "standing_order").collect()}
    assert [got[i]["k_symbol"] for i in (1, 2, 3, 4)] == ['say "hi"\nnext; line', None, "\r\n", " x "]
    assert [got[i]["bank_to"] for i in (1, 2, 3, 4)] == ["A;B", "NA", "", "\\"]
    assert [got[i]["amount"] for i in (1, 2, 3, 4)] == [1.5, None, None, 2.5]
    assert [(got[i]["account_to"], got[i]["delivery"]) for i in (1, 2, 4)] == [(5, "V1"), (None, "V1"), (None, "V2")]


def test_a_restarted_stream_takes_up_new_columns(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/trans.parquet").limit(40).cache()
    old = rows.withColumn("delivery", F.lit("V1"))
    # Sent again with two columns that nobody declared, and a third delivery without them.
    new = rows.withColumn("delivery", F.lit("V2")).withColumn("note", F.when(F.col("trans_id") % 2 == 0, " ").otherwise("x")).withColumn("extra", F.lit(7))
    got = stream_changing_deliveries(spark, "trans", [("V1", old), ("V2", new), ("V3", old.withColumn("delivery", F.lit("V3")))])
    distinct = rows.select("trans_id").distinct().count()
    assert got.columns[-2:] == ["extra", "note"]
    assert got.where("note is null and extra is null").count() == distinct
    assert got.where("note = if(trans_id % 2 = 0, 'none', 'x') and extra = '7'").count() == distinct
    assert got.count() == 2 * distinct


def test_logistic_fit_has_no_slope_left(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 2))
    y = rng.random(400) < 1 / (1 + np.exp(-(2 * x[:, 0] - x[:, 1] - 1)))
    rows = spark.createDataFrame([(*map(float, a), bool(b)) for a, b in zip(x, y, strict=True)], "a double, b double, y boolean").cache()
    model = fit_logistic(rows, ["a", "b"], "y")
    p = np.array([r[0] for r in rows.select(model.probability).collect()])
    loss = -np.mean(np.where(y, np.log(p), np.log(1 - p)))
    assert loss == pytest.approx(model.loss, abs=1e-9)
    assert abs(np.mean(p - y)) < 1e-5 and np.abs(((p - y)[:, None] * x).mean(0)).max() < 1e-3
    assert model.weights[0] > 1 > 0 > model.weights[1]


HISTORY = ("loan_id long, amount double, duration long, payments double, status string, history_days int, prior_transactions long, "
           "prior_credits double, prior_debits double, last_balance double, lowest_balance double")


def test_loans_that_ended_alike(spark):
    row = (100.0, 12, 10.0, "A", 5, 1, 1.0, 1.0, 1.0, 1.0)
    none = (100.0, 12, 10.0, "D", None, 0, 0.0, 0.0, None, None)
    history = spark.createDataFrame([(1, *row), (2, *none), (3, *row[:3], "none", *row[4:])], HISTORY)
    assert {tuple(r) for r in loans.default_scores(history).collect()} == {(1, "A", True, 0.0), (2, "D", False, 0.0)}
    assert {tuple(r) for r in loans.default_scores(history.where("status = 'D'")).collect()} == {(2, "D", False, None)}
    assert loans.default_scores(history.limit(0)).count() == 0


def test_loan_scores_beat_the_common_share(spark, data_dir):
    got = loans.loan_default_scores(spark, str(data_dir / "sf0.1")).toPandas()
    assert got["default_probability"].between(0, 1).all() and got["loan_id"].is_unique
    bad, p = (got[got["learned_from"]][c] for c in ("status", "default_probability"))
    y, share = (bad == "B").to_numpy(), (bad == "B").mean()
    loss = -np.mean(np.where(y, np.log(p), np.log(1 - p)))
    assert loss <= -(share * np.log(share) + (1 - share) * np.log(1 - share)) + 0.001
