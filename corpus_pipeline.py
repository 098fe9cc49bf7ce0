"""From raw documents to training tokens, in stages that each read what the one before has written.

    python -c "import corpus_pipeline; ..."   # run(spark, root) returns the tokens

Low-quality documents go first, then toxic ones, then near duplicates and
documents that hold benchmark questions; the rest is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketflow.llm import bpe, neardup, quality, templates, toxicity
from basketflow.llm.rows import one_label
from basketflow.session import work_path


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = one_label(spark.read.parquet(f"{root}/labels.parquet"), "quality")
    return quality.score(docs, quality.train(docs, labels)).where("predicted = 1").select(docs.columns)


def clean_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    labels = one_label(spark.read.parquet(f"{root}/labels.parquet"), "toxic")
    return toxicity.score(docs, toxicity.train(docs, labels)).where("predicted = 0").select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return neardup.one_of_each(docs)


def unseen_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without benchmark questions."""
    return templates.without_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of every document."""
    return bpe.encode(docs, bpe.read_ranks()).select("doc_id", "lang", "source", "tokens")


STAGES = [
    ("quality", good_documents),
    ("toxicity", clean_documents),
    ("near duplicates", distinct_documents),
    ("benchmark leaks", unseen_documents),
    ("tokens", tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared work folder and read by the next stage."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    out = work_path(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{out}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
