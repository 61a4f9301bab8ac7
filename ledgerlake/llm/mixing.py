"""Mix sources to target weights by iterative proportional fitting (raking).

The corpus is summed to cells (source x language x topic).  Raking scales the
cells' token weights until every marginal equals its target; a document is then
sampled with the ratio of its cell's raked weight to its cell's tokens.  Cells too
scarce for their weight are taken whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import WORD, documents, stored, unit_interval, with_row
from ledgerlake.operators.joins import checked_broadcast

DIMENSIONS = ["source", "lang", "topic"]
# A value's target share is its own share to this power: below 1, large parts shrink.
TEMPERATURES = {"source": 0.8, "lang": 0.9, "topic": 1.0}
TOLERANCE = 1e-3
ROUNDS_PER_STEP = 4
MAX_STEPS = 10
# Cells with this share of all tokens may fall short of their targets rather than limit the sample.
SCARCE = 0.01


def topic_of(text: Column) -> Column:
    """A coarse topic by the marks that a text carries; null and plain texts are prose."""
    return (F.when(text.contains(" | "), "tables")
            .when(text.contains("icense"), "licensed")
            .when(text.contains("@"), "contacts")
            .when(text.contains("!!"), "shouting")
            .otherwise("prose"))


def tokens_of(text: Column) -> Column:
    """Words of the text and one end mark, so every document weighs at least 1."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long") + 1


def tempered_shares(cells: DataFrame, column: str, power: float) -> DataFrame:
    """Target shares (column, share) that follow the corpus's own shares to ``power``."""
    own = cells.groupBy(column).agg(F.pow(F.sum("tokens").cast("double"), F.lit(power)).alias("own"))
    return own.select(column, (F.col("own") / F.sum("own").over(Window.partitionBy(F.lit(0)))).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = TOLERANCE) -> DataFrame:
    """Add ``weight`` to the cells so that each marginal's weights sum to its target share.

    ``cells`` has the dimension columns and ``tokens`` > 0; ``targets`` gives per
    dimension a table (dimension, share).  Values without a target, or with a
    share of 0, get weight 0, and shares of values absent from the cells are
    spread over the others.  Nulls are a value like any other.  Fitting stops when
    no marginal is off by more than ``tolerance`` of its target; targets that no
    weighting can meet together leave the closest fit of the last round.
    """
    for name, shares in targets.items():
        t = shares.select(F.col(name).alias("of"), F.col("share").alias(f"{name}_share"))
        cells = cells.join(t, cells[name].eqNullSafe(t["of"]), "left").drop("of").fillna(0.0, [f"{name}_share"])
    fitted = stored(cells.withColumn("weight", F.col("tokens").cast("double")), "mix-cells")
    for _ in range(MAX_STEPS):
        for name in [*targets] * ROUNDS_PER_STEP:
            held = F.sum("weight").over(Window.partitionBy(name))
            fitted = fitted.withColumn("weight", F.when(
                held > 0, F.col("weight") * F.col(f"{name}_share") / held).otherwise(0.0))
        fitted = stored(fitted, "mix-cells")
        off = [F.max(F.abs(F.col(f"{n}_now") / F.col(f"{n}_share") - 1)) for n in targets]
        now = fitted.where("weight > 0").select("*", *[
            (F.sum("weight").over(Window.partitionBy(n))
             / F.sum("weight").over(Window.partitionBy(F.lit(0)))).alias(f"{n}_now") for n in targets])
        if (now.agg(F.greatest(*off, F.lit(0.0)).alias("off")).first()["off"] or 0.0) <= tolerance:
            break
    return fitted.drop(*[f"{n}_share" for n in targets])


def left_over(target: DataFrame, per_weight: float, full: DataFrame, rest: DataFrame) -> DataFrame:
    """Target shares for the cells of ``rest``: what the tokens of ``full`` leave open of each value."""
    name = target.columns[0]
    open_ = (target.select(name, (F.col("share") * per_weight).alias("open"))
             .unionByName(full.select(name, (-F.col("tokens")).cast("double").alias("open")))
             .groupBy(name).agg(F.greatest(F.sum("open"), F.lit(0.0)).alias("open")))
    present = rest.select(F.col(name).alias("of")).distinct()
    return open_.join(present, open_[name].eqNullSafe(present["of"]), "left_semi").select(
        name, (F.col("open") / F.sum("open").over(Window.partitionBy(F.lit(0)))).alias("share"))


def sampling_rates(cells: DataFrame, targets: dict[str, DataFrame], sample_tokens: int | None = None) -> DataFrame:
    """Sampling probabilities (dimensions, ``rate``) that bring the cells to the targets.

    The sample is as large as sampling without repeats allows for all but the scarcest
    cells, which hold ``SCARCE`` of the tokens at most, or ``sample_tokens`` tokens in
    expectation if that is less.  Scarce cells are taken whole, and the others are raked
    again to what those leave open of the targets, so no small cell shrinks the sample.
    """
    fitted, ratio = rake(cells, targets), F.col("weight") / F.col("tokens")
    limits = fitted.where("weight > 0").agg(
        F.percentile(ratio, F.lit(1 - SCARCE), F.col("tokens")).alias("top"), F.sum("weight").alias("all")).first()
    per_weight = 1 / limits["top"] if limits["top"] else 0.0
    if sample_tokens is not None and limits["all"]:
        per_weight = min(per_weight, sample_tokens / limits["all"])
    size, scale, full = per_weight * (limits["all"] or 0.0), per_weight, fitted.limit(0)
    for _ in range(MAX_STEPS):
        over = ratio * scale > 1 + TOLERANCE
        if fitted.where(over).isEmpty():
            break
        full, rest = full.unionByName(fitted.where(over)), fitted.where(~over).drop("weight")
        fitted = rake(rest, {name: left_over(target, per_weight, full, rest) for name, target in targets.items()})
        sums = fitted.agg(F.sum("weight")).first()[0]
        scale = max(0.0, size - full.agg(F.sum("tokens")).first()[0]) / sums if sums else 0.0
    return fitted.select(*DIMENSIONS, F.least(ratio * scale, F.lit(1.0)).alias("rate")).unionByName(
        full.select(*DIMENSIONS, F.lit(1.0).alias("rate")))


def mixed(docs: DataFrame, temperatures: dict[str, float] = TEMPERATURES, seed: int = 23,
          sample_tokens: int | None = None) -> DataFrame:
    """Every document with its calibrated sampling rate and whether it was drawn.

    Returns row (the document's own columns in a struct), source, lang, topic,
    tokens, rate and sampled.  The draw depends on doc_id and seed alone, so copies
    of a row are drawn together.  Null sources and languages are values of their
    own, null and empty texts weigh one token, and an empty table gives no rows.
    """
    columns = {"source": docs["source"], "lang": docs["lang"], "topic": topic_of(docs["text"]),
               "tokens": tokens_of(docs["text"])}
    cells = stored(docs.select(*[c.alias(n) for n, c in columns.items()])
                   .groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")), "mix-cells")
    rates = sampling_rates(cells, {d: tempered_shares(cells, d, temperatures[d]) for d in DIMENSIONS}, sample_tokens)
    rates = checked_broadcast(rates.select(*[F.col(d).alias(f"of_{d}") for d in DIMENSIONS], "rate"))
    same = reduce(lambda a, b: a & b, [F.col(d).eqNullSafe(F.col(f"of_{d}")) for d in DIMENSIONS])
    return (with_row(docs, **columns).join(rates, same)
            .withColumn("sampled", unit_interval(F.col("row.doc_id"), F.lit(seed)) < F.col("rate"))
            .select("row", *DIMENSIONS, "tokens", "rate", "sampled"))


def mix_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sampling rate and draw of every document under raked source, language and topic weights."""
    return mixed(documents(spark, source_dir)).select(
        F.col("row.doc_id").alias("doc_id"), *DIMENSIONS, "tokens", "rate", "sampled")
