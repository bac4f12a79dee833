"""Prepare a corpus of documents for training: each stage takes what the one before has left.

A stage is called with ``(spark, docs, source_dir)`` and returns the documents that stay, with the columns of ``docs``;
the last one returns where each document's tokens lie in the training sequences. Between stages the rows are written
and read again, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import without_leaks
from quarry.llm.language import UNDETERMINED, fit_language_model, held_out, predict_languages
from quarry.llm.line_dedup import remove_copied_passages
from quarry.llm.packing import TOKENIZER_FILE, pack_documents
from quarry.llm.similarity import one_of_each_group
from quarry.llm.stored import stored
from quarry.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents in no language that the labelled documents have, and fill in the language where it is missing."""
    model = fit_language_model(docs.where(~F.coalesce(held_out(), F.lit(False))))
    found = predict_languages(docs, model).where(F.col("lang_pred") != UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def remove_copied_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Delete passages that an earlier document has, and documents of which nothing is left."""
    cleaned = remove_copied_passages(docs).where("removed_lines is null or text rlike '[^\\\\x20\\\\x09-\\\\x0D]'")
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("removed_lines").isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return cleaned.select(*docs.columns)


def remove_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return one_of_each_group(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold an item of the table ``benchmark``."""
    return without_leaks(docs, read_table(spark, source_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack the remaining documents' tokens into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("identify languages", identify_languages),
    ("remove copied lines", remove_copied_lines),
    ("remove near copies", remove_near_copies),
    ("remove benchmark leaks", remove_benchmark_leaks),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
