"""From raw documents to token files: the corpus pipeline.

    python corpus_pipeline.py SOURCE_DIR

Each stage takes what the stage before it kept.  Stages are written as Parquet and
read back, so a stage that fails is the only one to run again.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import decontamination, mixing, near_duplicates, quality, token_files
from ledgerlake.llm.common import documents, stored
from ledgerlake.operators.joins import checked_broadcast


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose doc_id is not listed; a null doc_id is never listed."""
    return docs.join(checked_broadcast(ids.select("doc_id").distinct()), "doc_id", "left_anti").select(*docs.columns)


def keep_well_written(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier grades as poor."""
    ratings = quality.ratings_of(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    grade = quality.graded(F.col("text"), docs, ratings, top=2)
    return docs.where(grade["chance"] >= quality.KEEP_PROBABILITY)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = near_duplicates.near_duplicate_groups(docs)
    return without(docs, groups.where("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without(docs, decontamination.benchmark_matches(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def draw_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics meet their target weights."""
    return mixing.mixed(docs).where("sampled").select("row.*")


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode what is left as token files; returns each document's place in them."""
    return token_files.token_table(docs, os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))


STAGES = [
    ("quality", keep_well_written),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixture", draw_mixture),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus-pipeline").getOrCreate(), sys.argv[1]).show()
