"""Compare Spark results with plain SQL run on DuckDB over the same source tables."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import duckdb
import pandas as pd


def duck_rows(source_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for f in sorted(Path(source_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return con.execute(sql).df()


def _cell(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item") and not hasattr(v, "__len__"):
        v = v.item()
    if isinstance(v, (int, float, Decimal)) and not isinstance(v, bool):
        f = round(float(v), 6)
        return int(f) if f.is_integer() else f
    if hasattr(v, "isoformat"):
        return str(v)[:10]
    if isinstance(v, str):
        return v
    if hasattr(v, "__len__"):
        return tuple(_cell(x) for x in v)
    if hasattr(v, "item"):
        return _cell(v.item())
    return v


def as_multiset(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return sorted((tuple(repr(_cell(v)) for v in row) for row in df[columns].itertuples(index=False)))


def assert_same_rows(spark_df, source_dir: str, sql: str) -> None:
    got = spark_df.toPandas()
    want = duck_rows(source_dir, sql)
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    assert as_multiset(got, list(got.columns)) == as_multiset(want, list(got.columns))
