"""Shards that each hold the corpus mixture: proportional stratified interleaving.

Rows of a source are shuffled by a seeded hash and ranked; a row's fractional
rank, (rank + 1/2) / rows of its source, spreads every source evenly over
[0, 1).  Sorting all rows by fractional rank therefore mixes the sources in
proportion everywhere, and any cut of that order has the corpus mixture.

No source and no order is ever ranked by one task.  Hashes and fractional ranks
are both evenly spread, so equal slices of their range hold about equally many
rows: rows are numbered inside a slice, and the slice's offset is a running sum
over the slice counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import documents, stored

ROWS_PER_SLICE = 20_000


def numbered(rows: DataFrame, group: list[str], slice_no: str, order: list[str], to: str) -> DataFrame:
    """Add ``to``: the row's place from 0 in its group's order, and ``<to>_of``, the group's size.

    ``slice_no`` must never fall along ``order``; each slice is numbered by itself.
    """
    counts = rows.groupBy(*group, slice_no).agg(F.count(F.lit(1)).alias("in_slice"))
    whole = Window.partitionBy(*group)
    offsets = counts.select(
        *[F.col(c).alias(f"of_{c}") for c in (*group, slice_no)],
        (F.sum("in_slice").over(whole.orderBy(slice_no).rowsBetween(Window.unboundedPreceding, 0))
         - F.col("in_slice")).alias("before"),
        F.sum("in_slice").over(whole).alias(f"{to}_of"),
    )
    place = F.row_number().over(Window.partitionBy(*group, slice_no).orderBy(*order))
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in (*group, slice_no)]
    return (rows.withColumn("in_slice", place).join(offsets, same)
            .withColumn(to, F.col("before") + F.col("in_slice") - 1)
            .drop("in_slice", "before", *[f"of_{c}" for c in (*group, slice_no)]))


def interleaved_shards(docs: DataFrame, shards: int, seed: int = 17,
                       rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """Deal documents into ``shards`` shards whose row counts differ by one at most.

    Returns doc_id, source, size (UTF-8 bytes of the text plus 16), text_crc32,
    shard and slot (place in the shard, from 0).  A null text counts as no
    bytes and has the checksum of the empty text; rows without a source form a
    source of their own; repeated rows are dealt like any others.  Shards beyond
    the number of rows stay empty, and an empty table gives no rows.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    rows = stored(docs.select(
        docs["doc_id"], docs["source"],
        (F.octet_length(text).cast("long") + 16).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(docs["doc_id"], F.lit(seed)).alias("shuffled"),
    ), "shard-rows")
    total = rows.count()
    slices = total // rows_per_slice + 1
    high_bits = F.shiftrightunsigned(F.col("shuffled").bitwiseXOR(F.lit(-1 << 63)), 33)
    ranked = numbered(rows.withColumn("slice_no", F.floor(high_bits * slices / float(1 << 31))),
                      ["source"], "slice_no", ["shuffled", "doc_id", "text_crc32"], "rank")
    spread = (ranked.drop("slice_no")
              .withColumn("fraction", (F.col("rank") + 0.5) / F.col("rank_of"))
              .withColumn("slice_no", F.floor(F.col("fraction") * slices))
              .withColumn("every", F.lit(0)))
    placed = numbered(spread, ["every"], "slice_no", ["fraction", "shuffled", "doc_id", "text_crc32"], "place")
    shard = F.expr(f"place * {shards} div {max(total, 1)}")
    return (placed.withColumn("shard", shard.cast("int"))
            .withColumn("slot", F.expr(f"place - (shard * {total}L + {shards - 1}) div {shards}"))
            .select("doc_id", "source", "size", "text_crc32", "shard", "slot"))


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deal all documents into 40 shards of equal row count and equal source mixture."""
    return interleaved_shards(documents(spark, source_dir), 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
