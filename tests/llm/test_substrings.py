"""Test substring deduplication against a brute-force index of all sliding windows."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from layered_mart.llm.substrings import remove_duplicate_substrings, find_repeated_paths
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_overlapping_texts,
    generate_words,
)


def count_remaining(rows, window):
    first_id_by_window, results = {}, []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        words, removed_positions = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1) if doc_id is not None else ():
            if (
                first_id_by_window.setdefault(
                    tuple(words[start : start + window]), doc_id
                )
                < doc_id
            ):
                removed_positions.update(range(start, start + window))
        remaining_words = tuple(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results.append((doc_id, len(words), len(removed_positions), remaining_words))
    return Counter(results)


@pytest.mark.parametrize(
    ("window", "vocabulary"), [(50, 5000), (50, 2), (7, 3), (2, 40)]
)
def test_removal_matches_brute_force_reference(spark_at_scale, window, vocabulary):
    long_doc_words = generate_words(1, 30_000)
    frequent_passage = " ".join(generate_words(2, 70))
    texts = [
        *EDGE_CASE_TEXTS,
        "same " * 60,
        "a b " * 70,
        "b a " * 40,
        " ".join(long_doc_words),
        " ".join(long_doc_words[9000:]),
    ]
    texts += [
        *generate_overlapping_texts(window, 80, window + 10, vocabulary),
        *(f"{number} {frequent_passage} {number}" for number in range(50)),
    ]
    ids = random.Random(0).sample(range(-50, 500), len(texts))
    rows = [
        *zip(ids, texts),
        (ids[20], texts[20]),
        (ids[21], texts[30]),
        (None, texts[40]),
        (2**63 - 1, frequent_passage),
    ]
    docs = make_documents(
        spark_at_scale, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    deduplicated = remove_duplicate_substrings(
        docs.withColumns({"walk": lit(1), "marks": lit(2)}), window
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple(row.text.encode().split()))
        for row in deduplicated
    )
    assert actual == count_remaining(rows, window)


def test_shared_passage_forms_one_path_and_remaining_whitespace_is_preserved(spark):
    passage = " ".join(generate_words(1, 300))
    short_passage = " ".join(generate_words(2, 49))
    docs = make_documents(
        spark,
        [
            f"{short_passage} x {passage}",
            f"First\n\nline. {passage}\nLast\tline. {short_passage}",
        ],
        [4, 7],
    )
    paths = sorted(
        (row.doc_id, row.start, row.end, row.first_doc_id)
        for row in find_repeated_paths(docs).collect()
    )
    assert paths == [(4, 50, 350, 4), (7, 2, 302, 4)]
    assert (
        collect_by_id(remove_duplicate_substrings(docs))[7].text
        == f"First\n\nline. Last\tline. {short_passage}"
    )


def test_passage_in_every_document_is_removed_with_one_text_shuffle(
    spark_at_scale, tmp_path
):
    passage = " ".join(generate_words(1, 55))
    texts = [f"{number % 7} {passage} {number}" for number in range(300)]
    make_documents(spark_at_scale, texts).write.parquet(str(tmp_path / "docs"))
    deduplicated = remove_duplicate_substrings(
        spark_at_scale.read.parquet(str(tmp_path / "docs"))
    )
    assert [row.n_removed for row in sorted(deduplicated.collect())] == [0] + [
        55
    ] * 6 + [56] * 293
    plan = (
        deduplicated._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert len(re.findall(r"FileScan parquet \[doc_id#\w+,text#", plan)) == 1
