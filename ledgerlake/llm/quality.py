"""Text quality from graded ratings: ordinal regression with a cumulative logit link.

One weight per feature is shared by all grades, and ordered thresholds cut the
scale: P(grade >= k) = sigmoid(weights . features - threshold_k).  A document gets
its expected grade and the probability of at least a wanted grade.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import documents
from ledgerlake.llm.features import (
    MIN_DEVIATIONS,
    Rows,
    drawn_rows,
    feature_rows,
    feature_sums,
    fitted,
    sigmoid,
    style_features,
    word_features,
)

# At most so many rated texts are used for fitting.
MAX_RATED = 20_000
PENALTY = 1e-3
KEEP_FROM = 1
KEEP_PROBABILITY = 0.5


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    parts = style_features(text), word_features(text)
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def telling_features(sums: DataFrame, grades: np.ndarray) -> np.ndarray:
    """Features whose values follow the grades beyond chance."""
    follows = F.abs(F.col("together") - float(grades.mean()) * F.col("total"))
    by_chance = F.sqrt(F.col("squares") * float(grades.var()) + 1e-9)
    found = sums.where((follows > MIN_DEVIATIONS * by_chance) & (F.col("n") >= 5)).select("feature").toArrow()
    return np.sort(found["feature"].to_numpy())


def fit_ordinal(x: Rows, k: int, grades: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights of ``k`` features and ``top`` rising thresholds of the cumulative logit model."""

    def thresholds(free: np.ndarray) -> np.ndarray:
        return np.cumsum(np.append(free[:1], np.exp(free[1:])))

    def gradient(p: np.ndarray) -> np.ndarray:
        cuts = thresholds(p[k:])
        above = sigmoid(x.dot(p[:k])[:, None] - cuts)  # P(grade >= 1 .. top)
        edge = np.hstack([np.ones((x.n, 1)), above, np.zeros((x.n, 1))])
        slope = edge * (1 - edge)
        at = np.arange(x.n)
        chance = np.maximum(edge[at, grades] - edge[at, grades + 1], 1e-12)
        on_score = -(slope[at, grades] - slope[at, grades + 1]) / chance / x.n
        on_cuts = np.zeros(top + 2)
        np.add.at(on_cuts, grades, slope[at, grades] / chance / x.n)
        np.add.at(on_cuts, grades + 1, -slope[at, grades + 1] / chance / x.n)
        rest = np.cumsum(on_cuts[1:-1][::-1])[::-1]
        return np.concatenate([x.gradient(on_score, k) + PENALTY * p[:k], rest[:1], rest[1:] * np.exp(p[k + 1:])])

    found = fitted(gradient, k + top)
    return found[:k], thresholds(found[k:])


def graded(text: Column, docs: DataFrame, ratings: DataFrame, top: int, wanted: int = KEEP_FROM) -> Column:
    """A struct of ``grade`` (expected, 0 to ``top``) and ``chance`` (of ``wanted`` or more) of a text.

    ``ratings`` has doc_id and label, a grade from 0 to ``top``; rows with a null are
    left out.  Null and empty texts are graded like any text without words.  Without
    ratings, every text has the highest grade: nothing speaks against it.
    """
    ratings = ratings.dropna().select("doc_id", F.col("label").cast("int").alias("label"))
    drawn = drawn_rows(ratings.join(docs.select("doc_id"), "doc_id", "left_semi"), MAX_RATED, 3)
    rated = drawn.select("label").toArrow()["label"].to_numpy()
    if not len(rated):
        return F.struct(F.lit(float(top)).alias("grade"), F.lit(1.0).alias("chance"))
    chosen = telling_features(feature_sums(docs, drawn, text_features), rated)
    rows, grades = feature_rows(docs, drawn, text_features, chosen)
    weights, cuts = fit_ordinal(rows, len(chosen), grades, top)
    kept = dict(zip(chosen.tolist(), weights.tolist(), strict=True))

    @F.pandas_udf("grade double, chance double")
    def grade(texts: pd.Series) -> pd.DataFrame:
        score = np.zeros(len(texts))
        for i, t in enumerate(texts):
            ids, values = text_features(t)
            score[i] = sum(kept.get(f, 0.0) * v for f, v in zip(ids.tolist(), values.tolist(), strict=True))
        above = sigmoid(score[:, None] - cuts)
        return pd.DataFrame({"grade": above.sum(1), "chance": above[:, wanted - 1]})

    return grade(text)


def ratings_of(labels: DataFrame) -> DataFrame:
    """Grades from the labels: 0 poor, 1 well written but toxic, 2 well written."""
    return labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1)
                         .when(F.col("quality") == 1, 2).alias("label"))


def grade_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected grade of every document, the chance that it is well written, and the choice to keep it."""
    docs = documents(spark, source_dir)
    ratings = ratings_of(spark.read.parquet(f"{source_dir}/labels.parquet"))
    found = docs.select("doc_id", graded(F.col("text"), docs, ratings, top=2).alias("x"))
    return found.select("doc_id", F.col("x.grade").alias("expected_grade"), F.col("x.chance").alias("chance"),
                        (F.col("x.chance") >= KEEP_PROBABILITY).alias("kept"))
