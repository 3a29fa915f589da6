"""From raw documents to packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocklens.llm import ngram_join, packing, rules, toxicity
from stocklens.llm.common import scan, stored, tokenizer_file


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return rules.keep_good(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are not toxic."""
    return toxicity.keep_clean(docs, scan(spark, root, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return ngram_join.keep_one(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Training sequences with the tokens of the documents."""
    return packing.sequences(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [("quality rules", good_documents), ("toxicity", clean_documents),
          ("near duplicates", distinct_documents), ("packing", packed_sequences)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; each stage's result is
    written before the next one reads it."""
    docs = scan(spark, root, "documents")
    for i, (name, stage) in enumerate(STAGES):
        docs = stage(spark, docs, root)
        if i + 1 < len(STAGES):
            docs = stored(docs, name.replace(" ", "-"))
    return docs
