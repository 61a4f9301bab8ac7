"""Data-quality checks over raw deliveries and bronze tables.

Each check is one aggregation with map-side partial aggregation; results
are small (per table, delivery and rule) and are unpivoted only after the
aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.dates import is_missing_text, try_parse_compact_date
from ledgerlake.functions.numbers import coerce_number
from ledgerlake.functions.text import is_blank, is_unknown_code
from ledgerlake.specs import DELIVERY, LINEAGE_COLUMNS, TableSpec


@dataclass(frozen=True)
class Rule:
    column: str
    rule: str
    failing: Column


def raw_rules(spec: TableSpec, raw_columns: Sequence[str]) -> list[Rule]:
    """The checks a raw delivery of ``spec`` must pass, one per (column, rule)."""
    rules: list[Rule] = []
    coded = dict(spec.translations)
    raw_name = {new: raw for raw, new in spec.renames.items()}
    numeric_raw = {raw_name.get(n, n): t for n, t in spec.numeric}
    for f in spec.raw_schema.fields:
        if f.name not in raw_columns or not isinstance(f.dataType, T.StringType):
            continue
        c = F.col(f.name)
        if f.name in spec.date_fields:
            rules.append(Rule(f.name, "bad_date", ~is_missing_text(c) & try_parse_compact_date(c).isNull()))
            rules.append(Rule(f.name, "missing_date", is_missing_text(c)))
        elif f.name in numeric_raw:
            rules.append(Rule(f.name, "not_numeric", c.isNotNull() & coerce_number(c, numeric_raw[f.name]).isNull()))
        elif f.name in coded:
            rules.append(Rule(f.name, "unknown_code", is_unknown_code(c, coded[f.name])))
        else:
            rules.append(Rule(f.name, "blank_text", is_blank(c)))
    return rules


def rule_failures(raw: DataFrame, table: str, rules: Sequence[Rule]) -> DataFrame:
    """Failing rows per (delivery, column, rule); only counts above zero."""
    if not rules:
        return raw.sparkSession.createDataFrame(
            [], "table_name string, delivery string, column_name string, rule string, failing_rows bigint"
        )
    counts = raw.groupBy(DELIVERY).agg(
        *[F.count_if(r.failing).alias(f"_f{i}") for i, r in enumerate(rules)]
    )
    pairs = F.array(
        *[
            F.struct(F.lit(r.column).alias("column_name"), F.lit(r.rule).alias("rule"),
                     F.col(f"_f{i}").alias("failing_rows"))
            for i, r in enumerate(rules)
        ]
    )
    return (
        counts.select(DELIVERY, F.explode(pairs).alias("_p"))
        .select(
            F.lit(table).alias("table_name"), F.col(DELIVERY).alias("delivery"),
            "_p.column_name", "_p.rule", "_p.failing_rows",
        )
        .where(F.col("failing_rows") > 0)
    )


def carried_columns(raw: DataFrame, table: str) -> DataFrame:
    """Per delivery: columns with at least one non-null value, the others, and row count."""
    cols = [c for c in raw.columns if c not in LINEAGE_COLUMNS]
    counts = raw.groupBy(DELIVERY).agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count(F.col(c)).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    carried = F.array_compact(F.array(*[F.when(F.col(f"_n{i}") > 0, F.lit(c)) for i, c in enumerate(cols)]))
    missing = F.array_compact(F.array(*[F.when(F.col(f"_n{i}") == 0, F.lit(c)) for i, c in enumerate(cols)]))
    return counts.select(
        F.lit(table).alias("table_name"), F.col(DELIVERY).alias("delivery"),
        F.array_sort(carried).alias("carried_columns"),
        F.array_sort(missing).alias("missing_columns"),
        "row_count",
    )


def orphan_counts(child: DataFrame, key: str, parent: DataFrame, parent_key: str, relation: str) -> DataFrame:
    """Child rows whose non-null ``key`` matches no ``parent_key``.

    The child is first reduced to one row per key value (partial aggregation
    absorbs even a key that holds a large share of the rows), so the join
    with the parent keys never sees a hot key.
    """
    per_key = child.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_rows"))
    parents = parent.select(F.col(parent_key).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    joined = per_key.join(parents, F.col("_k") == F.col("_pk"), "left")
    orphan = F.col("_k").isNotNull() & F.col("_pk").isNull()
    return joined.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("child_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("_rows"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_keys"),
    ).select(F.lit(relation).alias("relation"), "child_rows", "orphan_rows", "orphan_keys")


def repeated_keys(bronze: DataFrame, key: str, table: str) -> DataFrame:
    """Keys with two or more bronze rows."""
    return (
        bronze.groupBy(F.col(key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") >= 2)
        .select(F.lit(table).alias("table_name"), F.col("key_value").cast("bigint"), "versions")
    )
