"""Toxicity from confirmed toxic examples and unlabelled text: non-negative PU learning.

Nobody labels harmless text here: the classifier sees documents confirmed as toxic
and documents about which it is told nothing, a known share of which is toxic.  The
risk of calling unlabelled text harmless is corrected by that share,

    risk = prior * E_toxic[loss(+)] + max(0, E_unlabelled[loss(-)] - prior * E_toxic[loss(-)]),

and the part in max() is kept from going below zero, where the model would only
memorise its examples.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import documents
from ledgerlake.llm.features import (
    Rows,
    drawn_rows,
    feature_rows,
    feature_sums,
    fitted,
    sigmoid,
    word_features,
)

# At most so many texts of each kind are used for fitting.
MAX_TOXIC = 10_000
MAX_UNLABELLED = 20_000
PENALTY = 1e-6
THRESHOLD = 0.3
# A word tells if toxic texts have it more often than chance explains, by so many deviations.
MIN_DEVIATIONS = 3.0


def telling_features(toxic: DataFrame, unlabelled: DataFrame, n_toxic: int, n_unlabelled: int) -> np.ndarray:
    """Features that toxic texts have more often than unlabelled ones, beyond chance."""
    both = toxic.select("feature", F.col("n").alias("a")).join(unlabelled.select("feature", F.col("n").alias("b")), "feature", "left")
    by_chance = (F.coalesce("b", F.lit(0.0)) + 0.5) / (n_unlabelled + 1) * n_toxic
    found = both.where((F.col("a") >= 3) & (F.col("a") - by_chance > MIN_DEVIATIONS * F.sqrt(by_chance + 1)))
    return np.sort(found.select("feature").toArrow()["feature"].to_numpy())


def fit_pu(p: Rows, u: Rows, k: int, prior: float) -> np.ndarray:
    """Weights of ``k`` features and a constant that minimise the non-negative PU risk."""

    def gradient(x: np.ndarray) -> np.ndarray:
        at_p, at_u = sigmoid(p.dot(x[:k]) + x[k]), sigmoid(u.dot(x[:k]) + x[k])
        # Logistic loss: the slope is -(1 - s) for a text called toxic and s for one called harmless.
        harmless = np.mean(-np.log1p(-np.minimum(at_u, 1 - 1e-12))) - prior * np.mean(
            -np.log1p(-np.minimum(at_p, 1 - 1e-12)))
        on_p, on_u = prior * (at_p - 1) / p.n, np.zeros(u.n)
        if harmless >= 0:
            on_p, on_u = on_p - prior * at_p / p.n, at_u / u.n
        return np.append(p.gradient(on_p, k) + u.gradient(on_u, k), on_p.sum() + on_u.sum()) + PENALTY * np.append(x[:k], 0)

    found = fitted(gradient, k + 1, rounds=600)
    score, low, high = u.dot(found[:k]), -50.0, 50.0
    for _ in range(60):  # the mean score of unlabelled texts must be the prior
        found[k] = (low + high) / 2
        low, high = (low, found[k]) if sigmoid(score + found[k]).mean() > prior else (found[k], high)
    return found


def toxicity(text: Column, docs: DataFrame, toxic: DataFrame, unlabelled: DataFrame, prior: float) -> Column:
    """The probability that ``text`` is toxic, learnt from ids of toxic and of unlabelled documents.

    ``prior`` is the share of toxic texts among the unlabelled.  Null and empty texts
    get the score of a text without telling words; without any toxic or unlabelled
    example every score is ``prior``.
    """
    one = F.lit(1).alias("label")
    known = docs.select("doc_id")
    drawn = [drawn_rows(ids.select("doc_id", one).join(known, "doc_id", "left_semi"), limit, seed)
             for ids, limit, seed in ((toxic, MAX_TOXIC, 1), (unlabelled, MAX_UNLABELLED, 2))]
    sizes = [ids.count() for ids in drawn]
    if not all(sizes) or not 0 < prior < 1:
        return F.lit(float(min(max(prior, 0.0), 1.0)))
    chosen = telling_features(*(feature_sums(docs, ids, word_features) for ids in drawn), *sizes)
    weights = fit_pu(*(feature_rows(docs, ids, word_features, chosen)[0] for ids in drawn), len(chosen), prior)
    kept, bias = dict(zip(chosen.tolist(), weights[:-1].tolist(), strict=True)), float(weights[-1])

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        sums = [sum(kept.get(i, 0.0) for i in word_features(t)[0].tolist()) for t in texts]
        return pd.Series(sigmoid(np.array(sums, float) + bias))

    return score(text)


def score_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all documents; a quarter of them, by a hash of the id, is held out from learning."""
    docs = documents(spark, source_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(~held_out)
    prior = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    score = toxicity(F.col("text"), docs, labels.where("toxic = 1"), docs.where(~held_out), prior)
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))
