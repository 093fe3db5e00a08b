"""Prepare a text corpus for training: filter, remove near copies, mix the sources and encode the texts.

Each stage reads what its predecessor wrote and keeps the columns of ``documents`` until the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thesisflow.llm import byte_pairs, jaccard_join, quality, source_mix, tables, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the toxicity network scores below 0.3."""
    score = toxicity.toxicity_score(tables.in_small_batches(docs), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.filter(score(docs["text"]) < 0.3)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose nearest labelled texts vote for them with 0.7 or more."""
    score = quality.quality_score(tables.in_small_batches(docs), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.filter(score(docs["text"]) >= 0.7)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return jaccard_join.one_of_each(docs, width=5, percent=80)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share of words."""
    return source_mix.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text: doc_id, ids."""
    return byte_pairs.encode_documents(tables.in_small_batches(docs), tables.tokenizer_file())


STAGES = [("toxicity", drop_toxic), ("quality classifier", keep_good), ("n-gram Jaccard join", drop_near_copies),
          ("source mix", mix), ("byte-pair encoding", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents; each one's result is stored before the next begins."""
    docs = tables.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, sf_dir), "corpus_" + name.replace(" ", "_"))
    return docs
