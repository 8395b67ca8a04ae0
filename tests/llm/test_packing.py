"""Test the histogram packing plan against per-chunk best-fit, and packed sequences against source documents."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from layered_mart.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
    plan_slots,
)
from layered_mart.llm.tokenizer import Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_overlapping_texts,
)
from tests.llm.test_tokens import WORDS, ids_in, load_reference_encoder


def best_fit_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def get_contiguous_loads(placements):
    """Assert that the (sequence, offset, length) placements are contiguous and return sorted sequence lengths."""
    loads = Counter()
    for sequence, offset, length in sorted(placements):
        assert offset == loads[sequence]
        loads[sequence] += length
    assert sorted(loads) == list(range(len(loads)))
    return sorted(loads.values())


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_plan_matches_best_fit_decreasing(histogram):
    plan = plan_slots(histogram, 24)
    ranks = sorted(
        (slots.length, rank)
        for slots in plan
        for rank in range(slots.first_rank, slots.end_rank)
    )
    assert ranks == sorted(
        (length, rank) for length, count in histogram.items() for rank in range(count)
    )
    placements = [
        (
            first_sequence + index // chunks_per_sequence,
            first_offset + index % chunks_per_sequence * length,
            length,
        )
        for length, first_rank, end_rank, first_sequence, chunks_per_sequence, first_offset in plan
        for index in range(end_rank - first_rank)
    ]
    assert get_contiguous_loads(placements) == best_fit_loads(
        Counter(histogram).elements(), 24
    )


def test_plan_stays_small_for_hundreds_of_billions_of_chunks():
    assert (
        len(
            plan_slots(
                {length: 10**11 // (length + 300) for length in range(1, 4097)}, 4096
            )
        )
        < 20_000
    )


def test_packing_is_lossless_and_deterministic(spark_at_scale):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_overlapping_texts(1, 30, 6),
        "a " * 63,
        "a " * 64,
        *["a hot length"] * 100,
    ]
    doc_ids = [None, 1, 1, *range(3, len(texts))]
    encode = load_reference_encoder(WORDS)

    def pack_documents(num_partitions):
        docs = make_documents(
            spark_at_scale, texts, doc_ids, num_partitions
        ).withColumn("piece", lit("own"))
        return pack_chunks(
            tokenize_and_chunk(docs, Vocabulary.read(WORDS), 1, 64).withColumn(
                "rank", lit("own")
            ),
            64,
        )

    packed_chunks = pack_documents(3)
    rows = packed_chunks.collect()
    expected = Counter(
        (doc_id, start // 64, start, tuple(tokens[start : start + 64]))
        for doc_id, tokens in zip(doc_ids, ([*encode(text or ""), 1] for text in texts))
        for start in range(0, len(tokens), 64)
    )
    assert (
        Counter(
            (row.doc_id, row.piece, row.start, tuple(ids_in(row.ids))) for row in rows
        )
        == expected
    )
    placements = [(row.sequence_id, row.offset, row.length) for row in rows]
    assert get_contiguous_loads(placements) == best_fit_loads(
        [row.length for row in rows], 64
    )
    sequences = {
        row.sequence_id: ids_in(row.ids)
        for row in assemble_sequences(packed_chunks).collect()
    }
    assert all(
        sequences[row.sequence_id][row.offset :][: row.length] == ids_in(row.ids)
        for row in rows
    )
    assert Counter(pack_documents(5).collect()) == Counter(rows)


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_chunks(spark.createDataFrame([(8,), (length,)], "length int"), 8)
