"""Delivery files as a bank sends them: `;`-separated text (optionally gzip) or Parquet.

A text delivery is read by its own header, every value as text, and then
cast to the table's declared raw types, so that deliveries with different
headers line up by column name, never by position.  Spark decompresses
``.gz`` files itself.  Neither a gzip file nor one with line breaks inside quoted
cells can be split, so their rows are redistributed before any further work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.specs import DELIVERY, LANDED_AT, spec

TEXT_SUFFIXES = (".csv", ".csv.gz", ".txt", ".txt.gz")
# Words for a missing value in a numeric cell; in text columns they stay as they are.
MISSING = ("", "NA", "N/A", "n/a", "<NA>", "#N/A", "#NA", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan")


def has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether some record of a text file runs over several lines: one of its lines then has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_delivery_file(
    spark: SparkSession,
    path: str,
    table: str,
    delivery: str,
    landed_at: str,
    partitions: int | None = None,
) -> DataFrame:
    """One delivery file as raw rows with lineage columns.

    Declared columns are cast to the declared raw type; a value that does not
    fit (for example text in a numeric id) raises rather than vanishing.
    Undeclared columns stay text.
    """
    if path.endswith(TEXT_SUFFIXES):
        whole = path.endswith(".gz") or has_quoted_line_breaks(spark, path)
        df = (
            spark.read.option("sep", ";")
            .option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("inferSchema", False)
            .option("multiLine", whole)
            .option("nullValue", None)
            .option("emptyValue", "")
            .csv(path)
        )
        if whole:
            df = df.repartition(partitions or spark.sparkContext.defaultParallelism)
    else:
        df = spark.read.parquet(path)
    declared = spec(table).raw_schema
    cols = []
    for name in df.columns:
        if name in declared.fieldNames():
            value, kind = F.col(name), declared[name].dataType
            if isinstance(kind, T.NumericType) and df.schema[name].dataType == T.StringType():
                value = F.when(~F.trim(value).isin(*MISSING), value)
            cols.append(value.cast(kind).alias(name))
        elif name not in (DELIVERY, LANDED_AT):
            cols.append(F.col(name))
    return df.select(
        *cols,
        F.lit(delivery).alias(DELIVERY),
        F.lit(landed_at).cast("timestamp").alias(LANDED_AT),
    )
