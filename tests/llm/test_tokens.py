"""Test token IDs, counts and files against the reference tokenizer libraries."""

import json
import os
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from layered_mart.llm.token_counts import count_tokens, build_token_count_table
from layered_mart.llm.token_files import read_token_files, write_token_files
from layered_mart.llm.tokenizer import Encoder, Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_overlapping_texts,
    generate_words,
)

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
FRAGMENTS = [*" \n\t'.,<|>=sA1éİΣ̸́ \u0085 　᠎\x1c日", "'ll", "word", "<|endoftext|>"]


def load_reference_encoder(name):
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    if name == PIECES:
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def ids_in(binary):
    return np.frombuffer(binary, "<u4").tolist()


@pytest.mark.parametrize("name", [BYTES, WORDS, PIECES])
def test_cached_pretoken_encoding_matches_reference(name):
    encoder = Encoder(Vocabulary.read(name), cached_pretokens=50)
    encode = load_reference_encoder(name)

    def assert_matches_reference(texts):
        encoded = encoder.encode(pa.array(texts, pa.string()), 7).to_pylist()
        assert list(map(ids_in, encoded)) == [
            [*encode(text or ""), 7] for text in texts
        ]

    assert_matches_reference(EDGE_CASE_TEXTS)
    assert_matches_reference(
        [
            f"a{char}, {char}'s{char}  {char}\n\n{char}"
            for char in map(chr, range(0x3100))
        ]
    )
    random_texts = st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
        max_size=6,
    )
    settings(max_examples=400, deadline=None, database=None)(
        given(random_texts)(assert_matches_reference)
    )()


@pytest.mark.parametrize(
    ("name", "table_size"), [(BYTES, 3), (BYTES, 2**16), (PIECES, 100)]
)
def test_counts_match_reference_regardless_of_lookup_table_size(
    spark, name, table_size
):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_overlapping_texts(1, 20),
        " a" * 512,
        " a" * 513,
        " ".join(generate_words(2, 30_000)),
    ]
    docs = make_documents(spark, texts).withColumn("n_tokens", lit("own"))
    encode = load_reference_encoder(name)
    table = build_token_count_table(docs, Vocabulary.read(name), table_size)
    assert 0 < table.pretokens.size <= table_size
    counts_by_id = collect_by_id(count_tokens(docs, table))
    for doc_id, text in enumerate(text or "" for text in texts):
        row = counts_by_id[doc_id]
        expected_count = len(encode(text))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (
            len(text.encode()),
            expected_count,
            expected_count > 512,
        )


def test_count_tokens_does_not_shuffle(spark):
    docs = spark.createDataFrame(
        [(None, "a text"), (None, "a text")], "doc_id bigint, text string"
    )
    token_counts = count_tokens(
        docs, build_token_count_table(docs.limit(0), Vocabulary.read(BYTES))
    )
    assert [row.n_tokens for row in token_counts.collect()] == [2, 2]
    assert (
        "Exchange" not in token_counts._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("end_id", [0, 70_000])
def test_token_files_round_trip_in_document_order(spark, tmp_path, end_id):
    session = spark.newSession()
    path = str(tmp_path / "token files")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_overlapping_texts(1, 200),
        " ".join(generate_words(2, 30_000)),
    ]
    rows = [
        (None, "no id"),
        (-5, "a tie"),
        (-5, "b tie"),
        (-5, "b tie"),
        *zip(range(0, 10**6, 3), texts),
    ]
    docs = make_documents(
        session, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    ).withColumn("shard", lit(1))
    manifest = write_token_files(docs, path, Vocabulary.read(BYTES), end_id)
    encode = load_reference_encoder(BYTES)
    encoded_docs = [[*encode(text or ""), end_id] for _, text in rows]
    offsets = accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (doc_id, offset, len(token_ids), token_ids)
        for (doc_id, _), offset, token_ids in zip(rows, offsets, encoded_docs)
    ]

    def read_rows(predicate):
        token_rows = (
            read_token_files(session, path, predicate).orderBy("start").collect()
        )
        return [
            (row.doc_id, row.start, row.n_tokens, ids_in(row.ids)) for row in token_rows
        ]

    assert len(list(Path(path, "shards").glob("*.zst"))) > 1
    assert (manifest["documents"], manifest["tokens"]) == (
        len(rows),
        sum(map(len, encoded_docs)),
    )
    assert read_rows("true") == expected
    assert read_rows("doc_id IN (30, 36, 39, 600)") == [
        row for row in expected if row[0] in (30, 36, 39, 600)
    ]


def test_dictionary_improves_short_document_compression_and_is_validated(
    spark, tmp_path
):
    docs = make_documents(spark, generate_overlapping_texts(1, 400, 20))
    path = str(tmp_path)
    manifest = write_token_files(docs, path, Vocabulary.read(BYTES), 0)
    raw_payloads = (
        np.array(ids_in(row.ids), "<u2").tobytes()
        for row in read_token_files(spark, path).collect()
    )
    assert manifest["bytes"] < 0.7 * sum(
        len(zstandard.compress(payload)) for payload in raw_payloads
    )
    assert json.loads((tmp_path / "manifest.json").read_text()) == manifest
    with pytest.raises(FileExistsError):
        write_token_files(docs, path, Vocabulary.read(BYTES), 0)
    # The dictionary is deliberately corrupted for the test.
    (tmp_path / "dictionary.zdict").write_bytes(b"another dictionary")
    with pytest.raises(ValueError, match="dictionary"):
        read_token_files(spark, path)


def test_rows_with_same_id_are_split_across_shards_in_order(spark, tmp_path):
    session = spark.newSession()
    texts = sorted(" ".join(generate_words(seed, 20)) for seed in range(400))
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_token_files(
        make_documents(session, texts, [None] * len(texts)),
        str(tmp_path),
        Vocabulary.read(BYTES),
        0,
    )
    token_rows = read_token_files(session, str(tmp_path)).orderBy("start").collect()
    encode = load_reference_encoder(BYTES)
    assert [ids_in(row.ids) for row in token_rows] == [
        [*encode(text), 0] for text in texts
    ]
    shard_counts = (
        session.read.parquet(str(tmp_path / "index")).groupBy("shard").count().collect()
    )
    assert max(count for _, count in shard_counts) < len(texts) / 4
