"""Corpus pipeline: quality filtering, near-duplicate removal, decontamination, PII replacement and sequence packing.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus
tables. Every stage except the last preserves its input columns, including any extra ones, and
all stages accept an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, struct, when

from layered_mart.llm.decontamination import drop_contaminated
from layered_mart.llm.jobs import (
    WORD_END_ID,
    WORD_VOCABULARY,
    read_corpus_table,
    read_documents,
    surrogate_key,
)
from layered_mart.llm.packing import tokenize_and_chunk, pack_chunks
from layered_mart.llm.pii import replace_personal_data
from layered_mart.llm.quality import drop_low_quality
from layered_mart.llm.simhash import drop_near_duplicates
from layered_mart.llm.tokenizer import Vocabulary
from layered_mart.storage.scratch import ScratchSpace


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null or empty), too repetitive or symbol-heavy."""
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, and drop any repeated copies of it."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the benchmark. Documents with no words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values, keeping all rows and recomputing ``n_chars`` where the text changes."""
    masked_df = replace_personal_data(
        docs.select("doc_id", "text", struct("*").alias("row")), surrogate_key(spark)
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(col("n_replaced") > 0, length).otherwise(col("row.n_chars"))
        )
    return masked_df.select(row.alias("row")).select("row.*")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids``, ``sequence_id`` and ``offset`` in that sequence.

    Null or empty text yields one chunk containing only the end token. Duplicate rows are each packed separately.
    """
    packed_df = pack_chunks(
        tokenize_and_chunk(docs, Vocabulary.read(WORD_VOCABULARY), WORD_END_ID)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared directory for the next stage.

    Each output is deleted once the next has been written, so at most two copies of the corpus exist at a time.
    """
    docs = read_documents(spark, sf_dir)
    scratch = ScratchSpace(spark)
    for _, stage in STAGES:
        with scratch:
            scratch = ScratchSpace(spark)
            docs = scratch.stage(stage(spark, docs, sf_dir)).rows
    return docs
