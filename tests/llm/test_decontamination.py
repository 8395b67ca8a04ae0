"""Test the FM-index against a linear scan, and benchmark overlap against brute-force n-gram matching."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from layered_mart.llm.decontamination import (
    OverlapRules,
    remove_overlap_spans,
    drop_contaminated,
    find_overlap,
)
from layered_mart.llm.fm_index import FmIndex, build_suffix_array
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_overlapping_texts,
    generate_words,
)

SYMBOLS = st.sampled_from([1, 2, 3, 70_000])


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def split_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def compute_expected_overlap(text, items):
    words = split_words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item in items:
        item = split_words(item)
        size = min(len(item), 13)
        ngrams = {
            item[start : start + size] for start in range(len(item) - size + 1)
        } - {()}
        for start in range(len(words) - size + 1):
            if words[start : start + size] in ngrams:
                matched_positions.update(range(start, start + size))
                item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, item_ids - {None})),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


@settings(deadline=None, database=None)
@given(
    st.lists(SYMBOLS, max_size=60),
    st.integers(1, 9),
    st.lists(SYMBOLS, min_size=1, max_size=4),
)
def test_fm_index_matches_linear_scan(period, repeats, phrase):
    text = period * repeats
    assert list(build_suffix_array(np.array([*text, 0]))) == sorted(
        range(len(text) + 1), key=lambda start: text[start:]
    )
    index = FmIndex(np.array(text))
    encoded_phrase = np.array([symbol if symbol in text else -1 for symbol in phrase])
    (first,), (count,) = index.search(
        encoded_phrase, np.array([0]), np.array([len(phrase)])
    )
    expected = [
        start
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


@pytest.mark.parametrize(
    "rules", [OverlapRules(), OverlapRules(shard_bytes=700, block_bytes=900)]
)
def test_overlap_matches_brute_force_across_shard_and_block_sizes(
    spark_at_scale, rules
):
    overlapping_texts = generate_overlapping_texts(1, 50, 15)
    texts = [
        *EDGE_CASE_TEXTS,
        *overlapping_texts[12:],
        " ".join(generate_words(2, 50_000)) + " " + overlapping_texts[1].upper(),
        "ends with two",
        "words",
    ]
    edge_case_items = [
        (20, None),
        (21, "?!"),
        (22, "two, words"),
        (22, "ONE"),
        (None, "same"),
        (3, "same same"),
    ]
    edge_case_items.append((100, "École"))
    items = [
        *enumerate(overlapping_texts[:12]),
        *edge_case_items,
        *edge_case_items,
        (30, overlapping_texts[1]),
    ]
    results = collect_by_id(
        find_overlap(
            make_documents(spark_at_scale, texts),
            make_benchmark(spark_at_scale, items),
            rules,
        )
    )
    for doc_id, text in enumerate(texts):
        row = results[doc_id]
        assert (
            row.n_words,
            row.n_hit,
            row.item_ids,
            row.contaminated,
        ) == compute_expected_overlap(text, items)


def test_drops_documents_at_five_percent_overlap_and_removes_spans(spark):
    texts = [
        f"Start: the Answer! {' '.join(generate_words(1, num_filler_words))}"
        for num_filler_words in (37, 38)
    ]
    docs = make_documents(spark, [*texts, texts[1], None], [0, 1, 1, None]).withColumn(
        "contaminated", lit("own")
    )
    items = make_benchmark(spark, [(1, "the answer")])
    uncontaminated_rows = sorted(
        map(tuple, drop_contaminated(docs, items).collect()), key=str
    )
    assert uncontaminated_rows == [
        (1, texts[1], "own"),
        (1, texts[1], "own"),
        (None, None, "own"),
    ]
    cleaned = collect_by_id(remove_overlap_spans(docs, items))
    assert (cleaned[0].text, cleaned[0].spans, cleaned[None].text) == (
        texts[0].replace("the Answer! ", ""),
        [(1, 3)],
        None,
    )
    assert drop_contaminated(docs, items.limit(0)).count() == 4
