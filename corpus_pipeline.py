"""Turn raw documents into a token file for training.

Every stage takes (spark, docs, folder) and works on all that the stage before
it kept.  ``run`` stores each stage's result and reads it back, so a lost
executor costs at most one stage's unfinished tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skillpulse.llm import decontaminate, language_id, mixing, ngram_join, token_file
from skillpulse.session import new_run_dir
from skillpulse.sources.tables import read_table
from skillpulse.sources.writer import write_and_reload


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents written in a language that the corpus knows."""
    return language_id.keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return ngram_join.keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents without passages of the benchmark."""
    return decontaminate.decontaminate(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take every source up to its share of words, repeating documents where it is short."""
    return mixing.mix_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Store the token ids of the mixture and return each document's place in the file."""
    return token_file.store_documents(docs)


STAGES = [
    ("language ID", identify_language),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token file", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the place of every document in the token file."""
    docs, run_dir = read_table(spark, folder, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = write_and_reload(stage(spark, docs, folder), "corpus", f"stage-{number}", run_dir)
    return docs
