"""Column rules on hand-made edge values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from ledgerlake.functions.dates import parse_compact_date, try_parse_compact_date
from ledgerlake.functions.identity import birth_date, birth_gender
from ledgerlake.functions.numbers import coerce_number
from ledgerlake.functions.text import fill_blank, translate_codes
from ledgerlake.operators.cleaning import rename_columns, snake_case_columns
from ledgerlake.operators.quality import raw_rules, rule_failures
from ledgerlake.specs import TRANS_TYPE_CODES, spec


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_compact_dates_and_centuries(spark):
    df = one_column(spark, ["690101", "680101", "050203", "940119 00:00:00", None, ""])
    got = [r.d for r in df.select(parse_compact_date(F.col("v")).alias("d")).collect()]
    assert got == [dt.date(1969, 1, 1), dt.date(2068, 1, 1), dt.date(2005, 2, 3),
                   dt.date(1994, 1, 19), dt.date(1900, 1, 1), dt.date(1900, 1, 1)]


def test_impossible_date_stops_the_load(spark):
    with pytest.raises(Exception):
        one_column(spark, ["930231"]).select(parse_compact_date(F.col("v"))).collect()
    with pytest.raises(Exception):
        one_column(spark, ["93x101"]).select(parse_compact_date(F.col("v"))).collect()


def test_try_parse_reports_bad_dates_as_null(spark):
    df = one_column(spark, ["930231", "93x101", "930228", "9302"])
    got = [r.d for r in df.select(try_parse_compact_date(F.col("v")).alias("d")).collect()]
    assert got == [None, None, dt.date(1993, 2, 28), None]


def test_blank_text(spark):
    df = one_column(spark, ["", " ", None, "  ", "NA", "x"])
    got = [r.t for r in df.select(fill_blank(F.col("v")).alias("t")).collect()]
    assert got == ["none", "none", "none", "  ", "NA", "x"]


def test_codes_translate_whole_exact_cells(spark):
    df = one_column(spark, ["PRIJEM", "VYDAJ ", "prijem", "ODVOD", None])
    got = [r.t for r in df.select(translate_codes(F.col("v"), TRANS_TYPE_CODES).alias("t")).collect()]
    assert got == ["credit", "VYDAJ ", "prijem", "ODVOD", None]


def test_numeric_coercion(spark):
    df = one_column(spark, ["?", "12.0", "12.5", "7", None])
    got = [r.n for r in df.select(coerce_number(F.col("v"), T.LongType()).alias("n")).collect()]
    assert got == [None, 12, None, 7, None]


def test_birth_numbers(spark):
    df = one_column(spark, ["705213", "790306", "065612"])
    rows = df.select(birth_gender(F.col("v")).alias("g"), birth_date(F.col("v")).alias("b")).collect()
    assert [(r.g, r.b) for r in rows] == [
        ("F", dt.date(1970, 2, 13)), ("M", dt.date(1979, 3, 6)), ("F", dt.date(1906, 6, 12))]


def test_column_names(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`Loan-Amt` int, `a b.c` int, camelCase int")
    assert snake_case_columns(df).columns == ["loan_amt", "a_b_c", "camelcase"]
    df2 = spark.createDataFrame([(1, 2)], "a int, b int")
    assert rename_columns(df2, {"a": "b", "b": "c"}).columns == ["b", "c"]


def test_bad_dates_stop_the_load_without_ansi(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception):
            one_column(spark, ["930231"]).select(parse_compact_date(F.col("v"))).collect()
        with pytest.raises(Exception):
            one_column(spark, ["705299"]).select(birth_date(F.col("v"))).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_validation_rules_on_made_up_rows(spark):
    # Made-up ledger rows: one bad date, one missing date, unknown and blank codes.
    rows = [
        (1, 1, "930231", "PRIJEM", "VKLAD", 1.0, 1.0, "UROK", "AB", None, "V1"),
        (2, 1, "", "XXX", None, 1.0, 1.0, "ODVOD", " ", None, "V1"),
        (3, 1, "930101 00:00:00", "VYDAJ", "VYBER", 1.0, 1.0, "SIPO  ", None, None, "V2"),
    ]
    schema = ("trans_id bigint, account_id bigint, date string, type string, operation string, "
              "amount double, balance double, k_symbol string, bank string, account bigint, "
              "delivery string")
    raw = spark.createDataFrame(rows, schema)
    got = {(r.delivery, r.column_name, r.rule): r.failing_rows
           for r in rule_failures(raw, "trans", raw_rules(spec("trans"), raw.columns)).collect()}
    assert got == {
        ("V1", "date", "bad_date"): 1,
        ("V1", "date", "missing_date"): 1,
        ("V1", "type", "unknown_code"): 1,
        ("V1", "k_symbol", "unknown_code"): 1,
        ("V1", "bank", "blank_text"): 1,
        ("V2", "k_symbol", "unknown_code"): 1,
        ("V2", "bank", "blank_text"): 1,
    }
