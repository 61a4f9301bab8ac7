"""Stream landed deliveries into bronze, exactly once, surviving stops and restarts.

The source is the raw area (``<lake>/raw/<tenant>/<table>/delivery=<label>/``),
read as a file stream: every file landed there after the stream started, or
not yet processed before a stop, arrives in a micro-batch.  Each micro-batch
is handled by :class:`BronzeAppender`:

* the batch is cleaned by the table's rules and deduplicated;
* rows already stored in bronze by an earlier batch are removed with a
  null-safe anti-join on the key and a hash of every column;
* the remaining rows are written to ``batch=<id>`` of the streaming bronze
  table with ``overwrite``.

The checkpoint records which files each batch id holds before the batch
runs, so a batch replayed after a failure gets the same id and the same
files and simply rewrites its own folder: no duplicates and no loss.  No
streaming state grows with history; the stored bronze table is the record
of what has been seen.

A delivery may bring columns that nobody declared.  A stream takes up the columns of
all deliveries landed when it starts, so a restart widens it.  Each delivery is cleaned
by its own columns, and rows stored before a column came have null in it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators.cleaning import clean_rows, each_once, unseen
from ledgerlake.sources import fs
from ledgerlake.sources.lake import Lake
from ledgerlake.sources.raw import landed_deliveries, read_raw
from ledgerlake.specs import DELIVERY, LANDED_AT, spec

BATCH = "batch"
# Stored streaming rows are also partitioned by the year of this date column, so
# that a micro-batch only reads back the years it touches (years, not months:
# a year folder per batch keeps the file count low).
YEAR = "_year"
PRUNE_BY = {"trans": "date"}
# Files are read however old they are: a copied raw area keeps its old timestamps.
MAX_FILE_AGE = "36500d"


def undeclared_columns(spark: SparkSession, lake: Lake, table: str, deliveries: list[str] | None = None) -> list[T.StructField]:
    """Columns that landed deliveries carry beyond the declared ones, in order of name."""
    labels = landed_deliveries(spark, lake, table) if deliveries is None else deliveries
    if not labels:
        return []
    known = (*spec(table).raw_columns, DELIVERY, LANDED_AT)
    return sorted((f for f in read_raw(spark, lake, table, labels).schema if f.name not in known), key=lambda f: f.name)


def raw_stream_schema(table: str, extra: Iterable[T.StructField] = ()) -> T.StructType:
    s = spec(table)
    return T.StructType(
        list(s.raw_schema.fields)
        + list(extra)
        + [T.StructField(LANDED_AT, T.TimestampType()), T.StructField(DELIVERY, T.StringType())]
    )


def read_raw_stream(spark: SparkSession, lake: Lake, table: str, files_per_batch: int | None = None) -> DataFrame:
    """The raw area of ``table`` as a file stream, oldest files first."""
    schema = raw_stream_schema(table, undeclared_columns(spark, lake, table))
    reader = spark.readStream.schema(schema).option("latestFirst", "false").option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(lake.path("raw", table))


def stream_table_path(lake: Lake, name: str) -> str:
    return lake.path("bronze", f"{name}_stream")


def bronze_schema(spark: SparkSession, table: str, extra: Iterable[T.StructField] = ()) -> T.StructType:
    """Schema of a table's cleaned rows (worked out from the rules, no data read)."""
    empty = spark.createDataFrame([], raw_stream_schema(table, extra))
    return clean_rows(empty, spec(table)).schema


def stored_schema(spark: SparkSession, table: str, extra: Iterable[T.StructField] = ()) -> T.StructType:
    fields = list(bronze_schema(spark, table, extra).fields) + [T.StructField(BATCH, T.LongType())]
    if table in PRUNE_BY:
        fields.append(T.StructField(YEAR, T.IntegerType()))
    return T.StructType(fields)


def read_stream_table(spark: SparkSession, lake: Lake, name: str, before: int | None = None,
                      extra: Iterable[T.StructField] = ()) -> DataFrame | None:
    """Rows a streaming table holds (optionally only from batches before ``before``), with ``extra`` columns.

    Read with the declared schema, so batches that added no rows (and so left
    no data files) are fine.
    """
    path = stream_table_path(lake, name)
    if not fs.exists(spark, path):
        return None
    df = spark.read.schema(stored_schema(spark, name, extra)).parquet(path)
    if before is not None:
        df = df.where(F.col(BATCH) < before)
    return df


@dataclass
class BronzeAppender:
    """``foreachBatch`` handler that appends only new distinct cleaned rows to bronze.

    ``after`` hooks receive ``(new_rows, batch_id)`` after the rows are stored,
    to keep derived tables current from exactly the same rows.
    """

    lake: Lake
    table: str
    after: list[Callable[[DataFrame, int], None]] = field(default_factory=list)

    @property
    def name(self) -> str:
        return self.table

    @property
    def year_of(self) -> str | None:
        return PRUNE_BY.get(self.table)

    def cleaned(self, batch: DataFrame, extra: list[T.StructField]) -> DataFrame:
        """Distinct cleaned rows; an undeclared column stays null where its delivery lacks it."""
        s = spec(self.table)
        if not extra:
            return each_once(clean_rows(batch, s), s.dealt_by)
        spark, of = batch.sparkSession, {}
        for label in [r[0] for r in batch.select(DELIVERY).distinct().collect()]:
            held = tuple(f.name for f in undeclared_columns(spark, self.lake, self.table, [label]))
            of.setdefault(held, []).append(label)
        parts = [clean_rows(batch.where(F.col(DELIVERY).isin(labels)).drop(*{f.name for f in extra}.difference(held)), s)
                 for held, labels in of.items()]
        empty = spark.createDataFrame([], bronze_schema(spark, self.table, extra))
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts, empty).transform(each_once, s.dealt_by)

    def new_rows(self, batch: DataFrame, batch_id: int) -> DataFrame:
        s = spec(self.table)
        extra = [f for f in batch.schema if f.name not in (*s.raw_columns, DELIVERY, LANDED_AT)]
        cleaned = self.cleaned(batch, extra)
        seen = read_stream_table(batch.sparkSession, self.lake, self.name, batch_id, extra)
        if seen is None:
            return cleaned
        if self.year_of:
            # At most one value per calendar year, so the list is small.
            years = [r[0] for r in cleaned.select(F.year(self.year_of)).distinct().collect()]
            seen = seen.where(F.col(YEAR).isin(years))
        cols = [*s.bronze_columns, *(f.name for f in extra)]
        return unseen(cleaned, seen.select(*cols), s.key)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = self.new_rows(batch, batch_id)
        path = f"{stream_table_path(self.lake, self.name)}/{BATCH}={batch_id}"
        writer = rows.write.mode("overwrite")
        if self.year_of:
            writer = rows.withColumn(YEAR, F.year(self.year_of)).write.mode("overwrite").partitionBy(YEAR)
        writer.parquet(path)
        stored = spark.read.schema(stored_schema(spark, self.table)).parquet(path).select(
            *spec(self.table).bronze_columns
        )
        for hook in self.after:
            hook(stored, batch_id)


def checkpoint_path(lake: Lake, name: str) -> str:
    return f"{lake.root.rstrip('/')}/_checkpoints/{lake.tenant}/{name}"


def run_until_caught_up(
    spark: SparkSession,
    lake: Lake,
    table: str,
    handler: Callable[[DataFrame, int], None],
    query_name: str,
    files_per_batch: int | None = None,
) -> None:
    """Process every raw file not yet processed, then stop (``availableNow``).

    Calling this again later resumes from the checkpoint: only files landed
    since are read.
    """
    q = (
        read_raw_stream(spark, lake, table, files_per_batch)
        .writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint_path(lake, query_name))
        .trigger(availableNow=True)
        .queryName(query_name)
        .start()
    )
    q.awaitTermination()


def bronze_from_stream(spark: SparkSession, lake: Lake, table: str) -> DataFrame:
    """The streamed bronze table: every distinct cleaned row once."""
    extra = undeclared_columns(spark, lake, table)
    rows = read_stream_table(spark, lake, table, extra=extra)
    if rows is None:
        raise FileNotFoundError(f"stream for {table!r} has not stored any batch yet")
    return rows.select(*spec(table).bronze_columns, *(f.name for f in extra))
