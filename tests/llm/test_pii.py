"""Surrogates keep format, gender, script, identity and distinctness. All personal data is made up for the tests."""

import re

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import lit

from layered_mart.llm.entities import (
    MENTION_PREFILTER,
    GIVEN_NAMES,
    find_mentions,
    iban_remainder,
    luhn_remainder,
)
from layered_mart.llm.pii import replace_personal_data
from layered_mart.llm.surrogates import surrogate, match_format
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, make_documents

KEY = b"made up for the test"


def extract_surrogates(row):
    return [row.text[start:end] for _, start, end in row.replaced]


@pytest.mark.parametrize(
    ("text", "original", "shape"),
    [
        (
            "to jo.ann7@mail.example.com###",
            "jo.ann7@mail.example.com",
            r"[a-z]{2}\.[a-z]{3}\d@[a-z]{4}\.[a-z]{7}\.com",
        ),
        ("JO@EXAMPLE.ORG!!", "JO@EXAMPLE.ORG", r"[A-Z]{2}@[A-Z]{7}\.ORG"),
        ("почта@пример.рф", "почта@пример.рф", r"[а-я]{5}@[а-я]{6}\.рф"),
        ("call +1 (017) 555-0113.", "(017) 555-0113", r"\(\d{3}\) \d{3}-\d{4}"),
        ("call +49 30 1234567", "30 1234567", r"\d{2} \d{7}"),
        ("٠١٧-٥٥٥-٠١١٣", "٠١٧-٥٥٥-٠١١٣", r"[٠-٩]{3}-[٠-٩]{3}-[٠-٩]{4}"),
        ("4111 1111 1111 1111", "4111 1111 1111 1111", r"4\d{3}( \d{4}){3}"),
        ("from 192.0.2.17.", "192.0.2.17", r"[12]\d\d\.\d\.\d\.\d\d"),
        ("from 2001:db8::1 on", "2001:db8::1", r"[\da-f]{4}:[\da-f]{3}::[\da-f]"),
        ("ssn 000-12-3456", "000-12-3456", r"\d{3}-\d\d-\d{4}"),
        (
            "DE89 3704 0044 0532 0130 00",
            "DE89 3704 0044 0532 0130 00",
            r"DE\d\d( \d{4}){4} \d\d",
        ),
        ('token = "00ff00ff00ff"', "00ff00ff00ff", r"[\da-f]{12}"),
        ("Ask Dr. O'Neil.", "O'Neil", r"[A-Z][a-z]+"),
    ],
)
def test_surrogate_preserves_original_format(text, original, shape):
    ((start, end, kind, value),) = find_mentions(text)
    replacement = match_format(surrogate(KEY, kind, value), kind, original)
    assert text[start:end] == original != replacement
    assert re.fullmatch(shape, replacement)
    assert surrogate(KEY, kind, value) != surrogate(b"another key", kind, value)
    assert pc.match_substring_regex(pa.scalar(text), MENTION_PREFILTER).as_py()


@pytest.mark.parametrize("filler", ["b.", "A. ", "1"])
def test_finds_mention_after_long_near_match(filler):
    assert [
        mention.value
        for mention in find_mentions(f"Mr. a@{filler * 100_000}, then 192.0.2.1")
    ] == ["192.0.2.1"]


def test_surrogates_have_valid_check_digits():
    assert luhn_remainder(surrogate(KEY, "card", "4111111111111111")) == 0
    assert iban_remainder(surrogate(KEY, "iban", "de89370400440532013000")) == 1


def test_known_names_map_one_to_one_within_gender_and_script():
    for (kind, _), names in GIVEN_NAMES.items():
        surrogate_by_name = {name: surrogate(KEY, kind, name) for name in names.split()}
        assert sorted(surrogate_by_name.values()) == sorted(surrogate_by_name)
        assert all(
            name != replacement for name, replacement in surrogate_by_name.items()
        )


def test_surrogates_are_consistent_within_and_across_documents(spark):
    texts = [
        "Emma Quux met Mr. Zork Quux. Later Emma rang (017) 555-0113.",
        "Иван Петров и Анна Петрова",
        "filler " * 200_000 + "Ms. Quux has +1 017.555.0113",
    ]
    rows = collect_by_id(replace_personal_data(make_documents(spark, texts), KEY))
    emma, surname, zork, repeated_surname, repeated_emma, phone = extract_surrogates(
        rows[0]
    )
    assert (emma, surname) == (repeated_emma, repeated_surname)
    assert emma.lower() in GIVEN_NAMES[
        "female_name", "LATIN"
    ].split() and zork.endswith("o")
    assert extract_surrogates(rows[2]) == [surname, ".".join(re.findall(r"\d+", phone))]
    assert re.fullmatch(
        r"[А-Я][а-я]+ ([А-Я][а-я]+)ов и [А-Я][а-я]+ \1ова", rows[1].text
    )
    assert not re.search(
        "Emma|Quux|Zork|0113|Иван|Петр|Анна",
        " ".join(row.text for row in rows.values()),
    )


def test_surrogates_stay_unique_when_format_has_too_few_values(spark_at_scale):
    addresses = [f"{number}@a.test" for number in range(10)] + [
        f"1.{n // 81}.{n // 9 % 9}.{n % 9}" for n in range(600)
    ]
    texts = [f"{address} and {addresses[0]}" for address in addresses * 2]
    rows = collect_by_id(
        replace_personal_data(make_documents(spark_at_scale, texts), KEY)
    )
    surrogates, hot_key_surrogates = zip(
        *(extract_surrogates(rows[doc_id]) for doc_id in range(len(texts)))
    )
    assert surrogates[: len(addresses)] == surrogates[len(addresses) :] and set(
        hot_key_surrogates
    ) == {surrogates[0]}
    assert len(set(surrogates)) == len(addresses) and not set(surrogates) & set(
        addresses
    )


def test_pii_free_and_edge_case_texts_are_unchanged(spark):
    clean_text = "Version 4.0. of 2024-01-31 costs 1,234.50 at 10:30:15; 500-1000 May Day. 3.1415926535897932 std::cout"
    texts = [*EDGE_CASE_TEXTS, clean_text, clean_text]
    docs = make_documents(spark, texts, [None] * len(texts)).withColumns(
        {"redrawn": lit(1), "replaced": lit(2)}
    )
    rows = replace_personal_data(docs, KEY).collect()
    assert sorted((row.text for row in rows), key=str) == sorted(texts, key=str)
    assert all(
        (row.n_replaced, row.replaced, row.redrawn) == (0, [], 1) for row in rows
    )
