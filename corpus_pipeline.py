"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written as Parquet and read again as the next one's ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sensorwatch.llm import near_duplicates, packing, personal_data, quality_rules, repeated_sentences
from sensorwatch.llm.corpus_jobs import WORD_TOKENIZER, tokenizer_file
from sensorwatch.llm.tables import from_row, with_row
from sensorwatch.settings import configure_session, new_run_dir, table_path


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a quality rule rejects go."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return near_duplicates.one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sentences that repeat an earlier passage go; documents of which nothing is left go too."""
    changed = repeated_sentences.without_repeats(with_row(docs))
    return from_row(changed.where("text is null or text != '' or n_removed = 0"), docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Addresses, card and phone numbers give way to the name of their kind."""
    return personal_data.masked(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each document, or piece of a long one, lies in the training sequences."""
    return packing.packed_documents(docs, tokenizer_file(WORD_TOKENIZER))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each result is kept in the shared folder."""
    docs = configure_session(spark).read.parquet(table_path(tables_dir, "documents"))
    folder = new_run_dir(spark, "corpus_pipeline")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(path := os.path.join(folder, str(k)))
        docs = spark.read.parquet(path)
    return docs
