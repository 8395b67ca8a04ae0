"""Predefined jobs that each apply one operator to the full tables of a corpus directory and return per-row results.

The directory contains ``documents``, ``benchmark``, ``pages``, ``labels`` and ``conversations``, each as
``<name>.parquet``. Vocabulary files are read from ``TOKENIZER_DIR``. For jobs that can be expressed
in SQL, ``sql/<job>.sql`` contains the equivalent DuckDB query.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32, lower, lpad, regexp_replace, sha2, trim

from layered_mart.llm.chat import turns_to_events, format_conversations
from layered_mart.llm.decontamination import find_overlap
from layered_mart.llm.packing import tokenize_and_chunk, pack_chunks
from layered_mart.llm.pii import replace_personal_data
from layered_mart.llm.quality import evaluate_quality
from layered_mart.llm.simhash import find_near_duplicate_groups
from layered_mart.llm.substrings import remove_duplicate_substrings
from layered_mart.llm.token_counts import count_tokens, build_token_count_table
from layered_mart.llm.token_files import read_token_files, write_token_files
from layered_mart.llm.tokenizer import Vocabulary
from layered_mart.llm.urls import (
    ALLOW,
    BLOCK,
    classify_urls,
    create_listed_rules,
    mine_rules,
)
from layered_mart.operators.skew import repartition_small_input
from layered_mart.storage.scratch import new_shared_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
BYTE_END_ID = 0
WORD_VOCABULARY = "word_bpe_49k.json"
WORD_END_ID = 1
URL_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]
# Spark redacts settings with "secret" in their name from its logs. The default is public and only suitable for testing.
SECRET_SETTING = "spark.layeredMart.surrogateSecret"
TRIAL_SECRET = "trial"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning small inputs across all cores because text processing is CPU-intensive."""
    return repartition_small_input(read_corpus_table(spark, data_dir, "documents"))


def surrogate_key(spark: SparkSession) -> bytes:
    return spark.conf.get(SECRET_SETTING, TRIAL_SECRET).encode()


def get_expected_sql(job_name: str) -> str:
    """Return the DuckDB query that computes a job's expected output from the corpus tables."""
    return (files(__package__) / "sql" / f"{job_name}.sql").read_text("utf-8")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the first document in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words that overlap the benchmark, and a digest of the matching item ids."""
    overlap_df = find_overlap(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return overlap_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS BIGINT) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and byte-level BPE tokens in each document."""
    docs = read_documents(spark, data_dir)
    counts_df = count_tokens(
        docs, build_token_count_table(docs, Vocabulary.read(BYTE_VOCABULARY))
    )
    return counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence id and offset of every document chunk, with a checksum in place of its token ids."""
    chunks = tokenize_and_chunk(
        read_documents(spark, data_dir), Vocabulary.read(WORD_VOCABULARY), WORD_END_ID
    )
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the chat template to each conversation and include the spans that the loss is computed over."""
    return format_conversations(
        turns_to_events(read_corpus_table(spark, data_dir, "conversations"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics, whether it passes the quality filter, and any rejection reason."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    quality_df = evaluate_quality(read_documents(spark, data_dir))
    return quality_df.select("doc_id", *metric_cols, "base_failed", "kept", "reason")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page. Rules are mined from labeled pages, treating toxic or low-quality ones as unwanted."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_corpus_table(spark, data_dir, "labels")
    labels = labels.selectExpr(
        "doc_id AS page_id", "toxic = 1 OR quality = 0 AS unwanted"
    )
    classified_df = classify_urls(
        pages,
        create_listed_rules(spark, URL_RULES),
        mine_rules(pages.join(labels, "page_id")),
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule"
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII replaced, along with the count and kinds of the replaced mentions."""
    replaced_df = replace_personal_data(
        read_documents(spark, data_dir), surrogate_key(spark)
    )
    kinds_expr = "array_join(sort_array(array_distinct(replaced.kind)), ',') AS kinds"
    return replaced_df.selectExpr("doc_id", "text", "n_replaced", kinds_expr)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed as duplicates of earlier documents, and a digest of the rest."""
    normalized_text = trim(regexp_replace("text", r"[\t-\r ]{2,}|[\t-\r]", " "))
    deduped_df = remove_duplicate_substrings(read_documents(spark, data_dir))
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files in the shared directory, then read them back and return their index."""
    path = new_shared_path(spark, "tokens")
    write_token_files(
        read_documents(spark, data_dir),
        path,
        Vocabulary.read(BYTE_VOCABULARY),
        BYTE_END_ID,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
