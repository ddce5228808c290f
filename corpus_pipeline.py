"""From raw documents to token ids: quality, near copies, benchmark leaks, personal data, tokens.

Each stage takes (spark, docs, data folder) and returns the documents that stay, with all their
columns; the last returns their tokens.  ``run`` writes every stage's result as Parquet to the
cluster's shared folder and reads it again for the next one.

Every stage takes an empty table, further columns of any name, and rows with nulls or without a
doc_id; each says below what becomes of such rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadro.llm import benchmark_leaks, bpe_automaton, jobs, near_duplicates, personal_data, quality_model
from quadro.llm.tables import column_name, saved


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model takes for good ones.

    A null text scores like an empty one.  Repeated rows get the same score, so all of them stay or go.
    """
    model = quality_model.fit_quality_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    score = column_name(docs, "score")
    scored = quality_model.score_quality(docs, model, score)
    return scored.where(scored[score] >= jobs.GOOD_SCORE).drop(score)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id.

    Repeated rows stay once.  Texts that are null or have no words are nobody's copy and stay.
    """
    return near_duplicates.without_near_duplicates(docs)


def no_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any benchmark item.

    Texts that are null or empty contain none and stay; repeated rows stay or go together.
    """
    return benchmark_leaks.without_benchmark_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def no_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data masked; a null text stays null, and repeated rows stay."""
    return personal_data.mask_personal_data(docs)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id, n_tokens and token_ids of each row; a null or empty text has no tokens."""
    return bpe_automaton.encode_documents(docs, jobs.vocabulary()).drop("decoded")


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", one_of_each),
    ("benchmark", no_benchmark),
    ("personal_data", no_personal_data),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name)
    return docs
