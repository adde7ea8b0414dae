"""From raw documents to token ids: the stages that prepare a training corpus, in order.

Each stage takes the documents that the one before kept and returns documents with the same
columns; the last one returns their token ids. Stages are written as Parquet, so a run goes
on from written rows if executors are lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm import bpe, language_id, mixing, near_duplicates, repeated_passages
from tradeflow.llm.shared import free_name, lean_workers, small_batches, stored, table, tokenizer_spec


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language of the corpus; those without letters or far from all languages go.

    If no document names its language, there is nothing to compare with, and all stay. The
    session goes on with small batches of texts, and with Python workers that keep no freed memory.
    """
    small_batches(spark)
    lean_workers(spark)
    model = language_id.fit(docs)
    return docs.where(~language_id.identified(F.col("text"), model)["rejected"]) if model.languages else docs


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return near_duplicates.one_of_each(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occur more than once; a document of which nothing is left goes."""
    removed = free_name(docs, "removed")
    marked, whole = repeated_passages.with_removed(docs, removed), F.col(removed).isNull()
    left = F.when(whole, F.col("text")).otherwise(repeated_passages.without_removed("text", removed))
    cleaned = marked.withColumn("text", left).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.where(whole | (F.trim("text") != "")).select(docs.columns)


def mixed_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample mixed to the target shares of sources, languages and topics."""
    return mixing.mix(docs, name=free_name(docs, "mixing")).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The BPE ids of each document."""
    ids = bpe.encoded(F.col("text"), tokenizer_spec("word_bpe_49k.json"))
    made = docs.select("doc_id", "lang", "source", ids.alias("input_ids"))
    return made.withColumn("n_tokens", F.size("input_ids").cast("long"))


STAGES = [
    ("language identification", known_language),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("mixing", mixed_to_targets),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
