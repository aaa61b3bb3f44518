"""Whole jobs over a folder of tables: each reads its table in full and returns one row per document, piece or page."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..settings import configure_session, table_path
from . import benchmark_overlap, language_id, near_duplicates, packing, personal_data, quality_rules, repeated_bytes, repeated_sentences, tokens, url_filters

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return configure_session(spark).read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer's file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: fingerprint and the smallest doc_id of each document's group."""
    groups = near_duplicates.near_duplicate_groups(_documents(spark, tables_dir))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text without the sentences that repeat earlier passages."""
    return repeated_sentences.without_repeats(_documents(spark, tables_dir))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts that quality rules use, and whether each document is kept."""
    return quality_rules.judged(_documents(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each tokenized document, or piece of a long one, lies in the training sequences."""
    return packing.packed_documents(_documents(spark, tables_dir), tokenizer_file(WORD_TOKENIZER, tokenizer_dir))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's likeliest language; a fifth of the documents is held out from training."""
    docs = configure_session(spark).read.parquet(table_path(tables_dir, "documents"))
    return language_id.cross_checked(docs.select("doc_id", "text", "lang"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages may be used, by the rules for their URLs and by what those rules teach."""
    return url_filters.judged_urls(configure_session(spark).read.parquet(table_path(tables_dir, "pages")).select("page_id", "url"))


def documents_without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is left when every repeated 200-byte string is removed, and its digest."""
    kept = repeated_bytes.without_repeated_bytes(_documents(spark, tables_dir))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas, by kind and then by place."""
    kinds = F.array(*map(F.lit, personal_data.KINDS))
    keyed = F.sort_array(F.transform(spans, lambda s: F.struct(F.array_position(kinds, s["kind"]).alias("k"), s["start"], s["end"], s["kind"])))
    return F.array_join(F.transform(keyed, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data in each document: counts by kind of the plain forms, and all spans."""
    docs = _documents(spark, tables_dir)
    found = personal_data.find_personal_data(docs, personal_data.train_tagger(docs))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                        _listed(F.concat("base", "added")).alias("spans"))


def token_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the bytes that they decode to."""
    ranks = tokenizer_file(BYTE_RANKS, tokenizer_dir)
    decoded = tokens.decode_ids(tokens.encode_texts(_documents(spark, tables_dir), ranks), ranks)
    return decoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark texts, and which texts those are."""
    benchmark = configure_session(spark).read.parquet(table_path(tables_dir, "benchmark"))
    found = benchmark_overlap.benchmark_overlap(_documents(spark, tables_dir), benchmark)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.sort_array("items"), ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
