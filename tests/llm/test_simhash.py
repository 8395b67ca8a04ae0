"""Test SimHash fingerprints and near-duplicate groups against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import lit

from layered_mart.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, generate_words


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: node for node in nodes}
    while unmerged_edges := [
        (left, right) for left, right in edges if components[left] != components[right]
    ]:
        for left, right in unmerged_edges:
            components[left] = components[right] = min(
                components[left], components[right]
            )
    return components


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def make_near_duplicate_chain():
    """Return texts that each differ from the previous one by one word, so the first and last are dissimilar."""
    words, texts = generate_words(1, 400), []
    for step in range(60):
        words[step * 6] = "changed"
        texts.append(" ".join(words))
    return texts


def test_groups_match_brute_force_comparison(spark_at_scale):
    long_text = " ".join(generate_words(2, 70_000))
    texts = [
        *make_near_duplicate_chain(),
        *EDGE_CASE_TEXTS,
        "two\twords",
        long_text,
        long_text.upper(),
        *["a hot copy of this"] * 80,
    ]
    random.Random(0).shuffle(texts)
    fingerprints = list(map(fingerprint, texts))
    edges = [
        pair
        for pair in combinations(range(len(texts)), 2)
        if hamming_distance(*(fingerprints[index] for index in pair)) <= 2
    ]
    components = find_connected_components(range(len(texts)), edges)
    assert any(
        hamming_distance(fingerprints[doc_id], fingerprints[component_id]) > 2
        for doc_id, component_id in components.items()
    )
    groups = find_near_duplicate_groups(make_documents(spark_at_scale, texts)).collect()
    actual = sorted(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups
    )
    assert actual == [
        (doc_id, fingerprints[doc_id], component_id)
        for doc_id, component_id in components.items()
    ]


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3, 4])
def test_pairs_are_within_max_distance_and_preserve_components(spark, max_distance):
    rng = random.Random(max_distance)
    fingerprints = [0, -1, -(2**63)]
    while len(fingerprints) < 80:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(1, 6)))
        )
    pairs = find_near_duplicate_pairs(
        spark.createDataFrame(zip(fingerprints), "fingerprint bigint"), max_distance
    ).collect()
    assert all(0 < hamming_distance(*pair) <= max_distance for pair in pairs)
    all_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert find_connected_components(fingerprints, pairs) == find_connected_components(
        fingerprints, all_pairs
    )


def test_keeps_one_row_per_group_regardless_of_ids_and_extra_columns(spark):
    rows = [
        (5, "a b c"),
        (3, "A B C"),
        (3, "A B C"),
        (None, "a b c"),
        (3, "other"),
        *[(None, "z")] * 2,
        (9, None),
    ]
    ids, texts = zip(*rows)
    docs = make_documents(spark, texts, ids).withColumns(
        {"identity": lit(1), "row": lit(2), "fingerprint": lit(3)}
    )
    deduplicated = drop_near_duplicates(docs).collect()
    assert len(deduplicated) == 4
    assert set(map(tuple, deduplicated)) == {
        (*row, 1, 2, 3) for row in [(3, "A B C"), (3, "other"), (None, "z"), (9, None)]
    }
    groups = [
        (row.doc_id, row.component_id)
        for row in find_near_duplicate_groups(docs).collect()
    ]
    assert sorted(groups, key=str) == [
        (3, 3),
        (3, 3),
        (3, 3),
        (5, 3),
        (9, 9),
        (None, 3),
        (None, None),
        (None, None),
    ]


def test_deduplication_shuffles_each_join_side_once(spark_at_scale):
    docs = spark_at_scale.createDataFrame(
        [(1, "a"), (2, "a"), (3, "b")], "doc_id bigint, text string"
    )
    deduplicated = drop_near_duplicates(docs)
    assert sorted(row.doc_id for row in deduplicated.collect()) == [1, 3]
    assert (
        deduplicated._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
        .count("Exchange")
        == 2
    )


def test_variants_are_shuffled_once_with_only_the_flip_column(spark):
    pairs = find_near_duplicate_pairs(spark.range(3).selectExpr("id AS fingerprint"))
    plan = pairs._jdf.queryExecution().executedPlan().toString().splitlines()
    (shuffle_input,) = [
        child
        for node, child in zip(plan, plan[1:])
        if "Exchange hashpartitioning(variant" in node
    ]
    assert "Project [flip#" in shuffle_input and shuffle_input.count(",") == 1
