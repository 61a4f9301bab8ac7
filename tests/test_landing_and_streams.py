"""Landing, incremental landing and streaming into bronze, including restarts."""

from __future__ import annotations

import gzip
import os
import tempfile

from pyspark.sql import functions as F
from ledgerlake.plans.common import bronze_from_source, scratch_lake
from ledgerlake.sources.raw import LANDED_MARKER, delivery_path, land, landed_deliveries, read_raw
from ledgerlake.sources.tables import read_source
from ledgerlake.operators.panel import monthly_measures
from ledgerlake.streaming.deliveries import BronzeAppender, bronze_from_stream, run_until_caught_up
from ledgerlake.streaming.derived import MonthlyFlowDeltas
from ledgerlake.streaming.jobs import replay_deliveries


def rows_of(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_half_written_delivery_is_not_landed(spark, small_dir):
    lake = scratch_lake(spark, "test-half-written")
    rows = read_source(spark, small_dir, "trans")
    land(spark, lake, "trans", rows)
    marker = os.path.join(delivery_path(lake, "trans", "V2"), LANDED_MARKER)
    os.remove(marker)
    assert "V2" not in landed_deliveries(spark, lake, "trans")
    relanded = land(spark, lake, "trans", rows, force=False)
    assert [lg.delivery for lg in relanded if lg.written] == ["V2"]


def test_raw_area_round_trip(spark, small_dir):
    lake = scratch_lake(spark, "test-round-trip")
    rows = read_source(spark, small_dir, "district")
    land(spark, lake, "district", rows)
    back = read_raw(spark, lake, "district").select(*rows.columns)
    assert rows_of(back) == rows_of(rows)


class FailOnce:
    """Stores a batch, then fails the first time batch ``fail_at`` is seen."""

    def __init__(self, inner, fail_at):
        self.inner, self.fail_at, self.failed = inner, fail_at, False

    def __call__(self, batch, batch_id):
        self.inner(batch, batch_id)
        if batch_id == self.fail_at and not self.failed:
            self.failed = True
            raise RuntimeError("simulated loss of the job after its output was written")


def test_stream_survives_failure_and_resends(spark, small_dir):
    lake = scratch_lake(spark, "test-stream-restart")
    handler = FailOnce(BronzeAppender(lake, "trans"), fail_at=1)

    def catch_up(_label):
        try:
            run_until_caught_up(spark, lake, "trans", handler, "restart_test", files_per_batch=1)
        except Exception:
            run_until_caught_up(spark, lake, "trans", handler, "restart_test", files_per_batch=1)

    replay_deliveries(spark, lake, small_dir, ["trans"], catch_up)
    assert handler.failed
    expected = rows_of(bronze_from_source(spark, small_dir, "trans"))
    assert rows_of(bronze_from_stream(spark, lake, "trans")) == expected
    # The same deliveries sent again add nothing.
    land(spark, lake, "trans", read_source(spark, small_dir, "trans").where(F.col("delivery") == "V2"))
    run_until_caught_up(spark, lake, "trans", handler, "restart_test")
    assert rows_of(bronze_from_stream(spark, lake, "trans")) == expected


def test_flow_totals_survive_a_replayed_batch(spark, small_dir):
    lake = scratch_lake(spark, "test-flow-restart")
    flows = MonthlyFlowDeltas(lake)
    handler = FailOnce(BronzeAppender(lake, "trans", after=[flows]), fail_at=0)

    def catch_up(_label):
        try:
            run_until_caught_up(spark, lake, "trans", handler, "flow_restart_test")
        except Exception:
            run_until_caught_up(spark, lake, "trans", handler, "flow_restart_test")

    replay_deliveries(spark, lake, small_dir, ["trans"], catch_up)
    assert handler.failed
    cols = ["account_id", "month", "total_credits", "total_debits", "net_cash_flow", "transaction_count"]
    expected = monthly_measures(bronze_from_source(spark, small_dir, "trans")).select(*cols)
    assert rows_of(flows.current(spark).select(*cols)) == rows_of(expected)


def test_label_with_special_characters_lands_whole(spark, small_dir):
    lake = scratch_lake(spark, "test-label")
    rows = read_source(spark, small_dir, "loan").withColumn("delivery", F.when(
        F.col("delivery") == "V1", "1999-02-01 02:15").otherwise(F.col("delivery")))
    land(spark, lake, "loan", rows)
    assert "1999-02-01 02:15" in landed_deliveries(spark, lake, "loan")
    assert read_raw(spark, lake, "loan").count() == rows.count()


def test_delivery_without_rows_is_not_landed(spark, small_dir):
    lake = scratch_lake(spark, "test-empty-delivery")
    rows = read_source(spark, small_dir, "district")
    land(spark, lake, "district", rows, deliveries=["V1", "V2", "V3"])
    assert set(landed_deliveries(spark, lake, "district")) == {"V1", "V2"}


def test_text_deliveries_reach_bronze(spark, tmp_path):
    # Invented loans; the second delivery brings a new column and a doubled quote.
    head = '"loan_id";"account_id";"date";"amount";"duration";"payments";"status"'
    (tmp_path / "loan.V1.csv").write_text(head + '\n7;70;"960101";1200;12;100;"A"\n')
    with gzip.open(tmp_path / "loan.V2.csv.gz", "wt") as fh:
        fh.write(head + ';"note"\n8;80;"960202";2400;12;200;"C";"say ""hi""; there"\n')
    raw = read_source(spark, str(tmp_path), "loan")
    assert {(r.loan_id, r.delivery, r.note) for r in raw.collect()} == {
        (7, "V1", None), (8, "V2", 'say "hi"; there')}
    assert bronze_from_source(spark, str(tmp_path), "loan").count() == 2
