"""Prepare a document collection for training: filter, deduplicate, decontaminate, tokenize.

Each stage takes (spark, docs, folder) and returns the documents it keeps with the same
columns; the last one adds the tokens. `run` writes every stage's result and reads it
again, so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.bpe import VOCABULARY, encode_and_decode
from ledgerlens.llm.decontaminate import find_benchmark_text, is_contaminated
from ledgerlens.llm.near_duplicates import without_near_duplicates
from ledgerlens.llm.repeated_bytes import without_repeats
from ledgerlens.llm.repetition import passes_rules, repetition_profile
from ledgerlens.llm.texts import free_name
from ledgerlens.session import work_folder
from ledgerlens.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are long enough and neither repeat themselves nor consist of symbols."""
    into = free_name(docs, "profile")
    return repetition_profile(docs, into).where(passes_rules(F.col(into))).drop(into)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose sets of five-word runs are similar by 0.8 or more."""
    return without_near_duplicates(docs, percent=80)


def repeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without strings of 200 bytes that stand further ahead or in an earlier document."""
    into = free_name(docs, "deduplicated")
    cut = without_repeats(docs, into, keep_first=True)
    text = F.when(F.col(into)["n_removed"] > 0, F.col(into)["kept"].cast("string")).otherwise(F.col("text"))
    cut = cut.withColumn("text", text).drop(into)
    return cut.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else cut


def benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth comes from the benchmark."""
    into = free_name(docs, "found")
    return find_benchmark_text(docs, read_table(spark, folder, "benchmark"), into).where(~is_contaminated(F.col(into))).drop(into)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their token ids and what these decode to."""
    return encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), free_name(docs, "encoded"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated text", repeated_text),
    ("benchmark text", benchmark_text),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = read_table(spark, folder, "documents")
    work = work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
