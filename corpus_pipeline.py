"""The corpus pipeline: from raw documents to token files for training.

Each stage takes (spark, docs, tables_dir) and works on all that the one before kept. Its result is
written as a table in the shared folder, so that a later failure does not repeat it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.llm.decontaminate import without_leaks
from gaugeflow.llm.jaccard import near_duplicates
from gaugeflow.llm.language import in_known_languages
from gaugeflow.llm.mixing import in_whole_documents
from gaugeflow.llm.shared import written
from gaugeflow.llm.tokens import tokenized


def language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Note the language of each text; drop those where none can be told, as they have no letter."""
    return in_known_languages(docs)


def near_duplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    copies = near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return without_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have weights 3, 1 and 2 in turn.

    Documents are taken whole, so many of each source that their words meet its share of the mix.
    """
    return in_whole_documents(docs, [3, 1, 2], 1.5)


def token_files(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token ids of the documents, and list the documents as the files hold them."""
    return tokenized(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [("language", language), ("near duplicates", near_duplicate),
          ("decontamination", decontamination), ("source mix", source_mix),
          ("token files", token_files)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the result lists the documents in the token files."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
