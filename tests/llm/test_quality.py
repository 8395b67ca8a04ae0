"""Test repetition metrics against a reference implementation, and quality rules at their thresholds."""

from collections import Counter

from pyspark.sql.functions import lit

from layered_mart.llm.quality import (
    NGRAM_FRACTION_LIMITS,
    drop_low_quality,
    evaluate_quality,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_overlapping_texts,
    generate_words,
)


def compute_expected_metrics(text):
    def split_words(segment):
        return [word.decode() for word in segment.encode().split()]

    def find_repeated_positions(size):
        ngrams = [
            tuple(words[start : start + size]) for start in range(len(words) - size + 1)
        ]
        counts = Counter(ngrams)
        return {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(size)
        }

    words = split_words(text)
    line_counts = Counter(line for line in text.split("\n") if split_words(line))
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_dup_lines": sum(count - 1 for count in line_counts.values()),
        "dup_line_chars": sum(
            (count - 1) * len("".join(split_words(line)))
            for line, count in line_counts.items()
        ),
        "n_repeat_words": len(find_repeated_positions(8)),
        **{
            f"dup_{size}gram_chars": sum(
                len(words[position]) for position in find_repeated_positions(size)
            )
            for size in NGRAM_FRACTION_LIMITS
        },
    }


def test_metrics_match_reference_implementation(spark):
    long_text = " ".join(generate_words(1, 250_000) + generate_words(1, 1000))
    texts = [
        *EDGE_CASE_TEXTS,
        "é é\n\n \n \né é\né é\r\n",
        long_text,
        *generate_overlapping_texts(2, 40, 12),
        *generate_overlapping_texts(3, 20, 20, 2),
    ]
    results = collect_by_id(evaluate_quality(make_documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        expected = compute_expected_metrics(text or "")
        assert {name: results[doc_id][name] for name in expected} == expected


def test_each_rule_rejects_only_beyond_its_threshold(spark):
    def make_text_with_repeat(phrase, num_filler_words):
        return " ".join(
            [
                phrase,
                *(f"filler{index:05d}" for index in range(num_filler_words)),
                phrase,
            ]
        )

    fifteen_words = " ".join("abcdefghijklmno")
    cases = {
        " ".join(generate_words(1, 20)): None,
        " ".join(generate_words(1, 19)): "too_short",
        None: "too_short",
        make_text_with_repeat(fifteen_words, 70): None,
        make_text_with_repeat(fifteen_words, 69): "repeated_words",
        make_text_with_repeat("\n" + "long" * 30 + "\n", 20): "repeated_lines",
        make_text_with_repeat(
            "extraordinarily long winded and repetitive wording", 12
        ): "repeated_5grams",
        " | ".join(generate_words(1, 30)): "symbols",
    }
    results = collect_by_id(evaluate_quality(make_documents(spark, list(cases))))
    assert [results[doc_id].reason for doc_id in range(len(cases))] == list(
        cases.values()
    )
    assert all(row.kept == (row.reason is None) for row in results.values())
    assert all(
        row.base_failed == (row.reason in ("too_short", "repeated_words"))
        for row in results.values()
    )


def test_conflicting_columns_are_overwritten_by_evaluation_but_preserved_by_filter(
    spark,
):
    clean_text = " ".join(generate_words(1, 30))
    docs = make_documents(
        spark, [clean_text, clean_text, "short"], [None, None, 1]
    ).withColumns({"KEPT": lit("x"), "a.b": lit(1)})
    assert sorted(
        (row.kept, row["a.b"]) for row in evaluate_quality(docs).collect()
    ) == [(False, 1), (True, 1), (True, 1)]
    assert (
        list(map(tuple, drop_low_quality(docs).collect()))
        == [(None, clean_text, "x", 1)] * 2
    )
