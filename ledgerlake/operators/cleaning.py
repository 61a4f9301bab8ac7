"""Declarative cleaning of raw deliveries into bronze rows.

The rules of a :class:`~ledgerlake.specs.TableSpec` run per row, in a fixed
order: hooks, compact dates, code translation, renames, numeric coercion,
money typing, then blank filling.  All of it is column expressions in a
single projection, so the whole cleaning step is one code-generated stage.
Deduplication is one shuffle and ``distinct`` after the union of all deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.dates import parse_compact_date
from ledgerlake.functions.numbers import coerce_number, to_money
from ledgerlake.functions.text import fill_blank, translate_codes
from ledgerlake.specs import (
    BLANK_TEXT_FILLER,
    LINEAGE_COLUMNS,
    MISSING_DATE,
    TableSpec,
)

# Rows of a large table that one task takes at a time.
ROWS_PER_TASK = 250_000


def conform_raw(df: DataFrame, spec: TableSpec, keep_lineage: bool = False) -> DataFrame:
    """Declared raw columns with declared types; absent ones are null.

    Undeclared columns pass through as text, after the declared ones.
    """
    cols = []
    for f in spec.raw_schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    extra = [c for c in df.columns if c not in spec.raw_columns and c not in LINEAGE_COLUMNS]
    cols += [F.col(c).cast("string").alias(c) for c in extra]
    if keep_lineage:
        cols += [F.col(c) for c in LINEAGE_COLUMNS if c in df.columns]
    return df.select(*cols)


def rename_columns(df: DataFrame, renames: dict[str, str]) -> DataFrame:
    """Rename by map, ignoring absent keys; all names are computed first, so
    ``a->b, b->c`` never yields two columns named ``c``."""
    return df.toDF(*[renames.get(c, c) for c in df.columns])


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Lower-case names and turn ``-``, space and ``.`` into ``_``."""
    def snake(name: str) -> str:
        return name.lower().replace("-", "_").replace(" ", "_").replace(".", "_")

    return df.toDF(*[snake(c) for c in df.columns])


def fill_blanks(df: DataFrame, skip: tuple[str, ...] = LINEAGE_COLUMNS) -> DataFrame:
    """Blank text becomes 'none' and a missing date becomes 1900-01-01; numbers stay null."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in skip:
            cols.append(c)
        elif isinstance(f.dataType, T.StringType):
            cols.append(fill_blank(c, BLANK_TEXT_FILLER).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.coalesce(c, F.lit(MISSING_DATE).cast("date")).alias(f.name))
        else:
            cols.append(c)
    return df.select(*cols)


def clean_rows(raw: DataFrame, spec: TableSpec, keep_lineage: bool = False) -> DataFrame:
    """Apply ``spec``'s rules to every raw row (no deduplication)."""
    df = conform_raw(raw, spec, keep_lineage=keep_lineage)
    for hook in spec.hooks:
        df = df.transform(hook)
    if spec.date_fields:
        df = df.withColumns(
            {c: parse_compact_date(F.col(c), MISSING_DATE) for c in spec.date_fields}
        )
    for column, codes in spec.translations:
        df = df.withColumn(column, translate_codes(F.col(column), codes))
    if spec.renames:
        df = rename_columns(df, spec.renames)
    if spec.numeric:
        df = df.withColumns({c: coerce_number(F.col(c).cast("string"), t) for c, t in spec.numeric})
    if spec.money:
        df = df.withColumns({c: to_money(F.col(c)) for c in spec.money})
    df = fill_blanks(df)
    extra = [c for c in df.columns if c not in spec.bronze_columns and c not in LINEAGE_COLUMNS]
    lineage = [c for c in LINEAGE_COLUMNS if keep_lineage and c in df.columns]
    return df.select(*spec.bronze_columns, *extra, *lineage)


def parts_for(rows: DataFrame) -> int:
    """So many parts that a task's share of ``rows``, and the memory it takes, stays the same however many there are."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_TASK))


def each_once(rows: DataFrame, dealt_by: tuple[str, ...] = (), parts: int | None = None) -> DataFrame:
    """Every distinct row once.

    Rows are dealt to tasks before they are compared: a task that reads a file would otherwise
    hold all rows of its part of the file.  Steps that group by ``dealt_by``, or by
    more columns, then find their rows together and do not shuffle them again.
    """
    keys = [F.col(f"`{c}`") for c in dealt_by or rows.columns]
    return (rows.repartition(parts, *keys) if parts else rows.repartition(*keys)).distinct()


def unseen(rows: DataFrame, seen: DataFrame, key: str) -> DataFrame:
    """The ``rows`` that ``seen`` lacks, null equal to null.

    ``seen`` is often the far larger side, so it is not shuffled whole: rows are equal if their
    keys are, and a 64-bit hash of all columns.
    """
    cells = [F.col(f"`{c}`") for c in rows.columns]
    marks = [F.col(key).alias("~key"), F.xxhash64(*cells, *[c.isNull() for c in cells]).alias("~hash")]
    new, old = rows.select("*", *marks), seen.select(*marks)
    same = new["~key"].eqNullSafe(old["~key"]) & (new["~hash"] == old["~hash"])
    return new.join(old, same, "left_anti").drop("~key", "~hash")


def bronze_rows(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Cleaned rows of all deliveries, each distinct row once.

    Lineage columns are dropped before the ``distinct``, so a row sent again
    in a later delivery collapses, while a corrected row (one cell changed)
    stays beside the old one.
    """
    return each_once(clean_rows(raw, spec), spec.dealt_by, parts_for(raw) if spec.dealt_by else None)
