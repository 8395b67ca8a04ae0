"""Compare operators with plain Python results, using skewed data where one key has a third of the rows."""

from collections import Counter
from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from layered_mart.operators.components import find_connected_components
from layered_mart.operators.dedupe import latest_per_key
from layered_mart.operators.keys import assign_sequential_keys
from layered_mart.operators.lookup import join_lookup, compute_salt_count
from layered_mart.operators.merge import update, upsert, get_upserted_rows
from layered_mart.operators.running import (
    running_max,
    running_sum,
    with_running_aggregates,
    with_rank,
)
from layered_mart.operators.skew import HOT_KEY_ROWS, find_hot_keys, is_hot_key
from layered_mart.operators.timeline import (
    SHORT_HISTORY_THRESHOLD,
    build_scd2_versions,
    with_valid_version,
)
from tests.rows import OPEN_END_DATE, make_df, values

KEYED_SCHEMA = {"id": "bigint", "k": "bigint", "v": "bigint"}
TEXT_SCHEMA = {"k": "bigint", "a": "string", "b": "string"}


@pytest.fixture
def many_tasks(spark_at_scale):
    """Disable AQE partition coalescing so that small shuffles still run across multiple tasks."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark_at_scale.conf.set(config_key, "false")
    yield spark_at_scale
    spark_at_scale.conf.unset(config_key)


def generate_skewed_rows(count=900):
    rng = Random(7)
    return [
        (n, 7 if n % 3 == 0 else rng.choice((None, *range(300))), rng.randrange(50))
        for n in range(count)
    ]


def test_latest_per_key_returns_whole_row_and_sorts_nulls_last(spark):
    rows = [
        (1, 1, 10),
        (3, 1, None),
        (3, 1, None),
        (None, 1, 99),
        (None, 2, 5),
        (4, None, 6),
    ]
    latest_df = latest_per_key(make_df(spark, KEYED_SCHEMA, rows), ["k"], ["id"])
    assert values(latest_df) == [(None, 2, 5), (3, 1, None), (4, None, 6)]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(many_tasks, how):
    df = make_df(many_tasks, KEYED_SCHEMA, generate_skewed_rows())
    lookup_df = make_df(
        many_tasks,
        {"k": "int", "label": "string"},
        [(k, f"#{k}") for k in (None, *range(1, 300, 2))],
    )
    assert values(join_lookup(df, lookup_df, ["k"], how)) == values(
        df.join(lookup_df, "k", how)
    )


def test_lookup_distributes_hot_key_across_partitions(many_tasks):
    joined_df = join_lookup(
        make_df(many_tasks, KEYED_SCHEMA, generate_skewed_rows()),
        many_tasks.range(300).toDF("k"),
        ["k"],
        "inner",
    )
    rows_per_partition = Counter(
        row.task
        for row in joined_df.withColumn("task", spark_partition_id()).collect()
        if row.k == 7
    )
    assert len(rows_per_partition) == 8
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 3


def test_hot_keys_are_detected_by_sampling(spark):
    df = spark.range(6 * HOT_KEY_ROWS).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS k"
    )
    hot_keys = find_hot_keys(df, [["k"], ["id"]])
    hashes = spark.sql("SELECT xxhash64(7L), xxhash64(CAST(NULL AS BIGINT))").first()
    assert hot_keys == {
        ("k",): pytest.approx(dict.fromkeys(hashes, 2 * HOT_KEY_ROWS), rel=0.15)
    }


def test_minimum_row_fraction_limits_number_of_hot_keys(spark):
    df = spark.range(40_000).selectExpr("IF(id < 10000, -1, id % 1500) AS k")
    assert list(find_hot_keys(df, [["k"]], hot_rows=10)["k",].values()) == [10_000]
    assert df.filter(is_hot_key(df, ["k"], hot_rows=10)).count() == 10_000


def test_salt_count_grows_with_row_count_up_to_partition_based_cap():
    assert [
        compute_salt_count(row_count, partitions=20_000)
        for row_count in (20_000, 10**6, 10**12)
    ] == [64, 512, 262_144]


def test_upsert_overwrites_only_specified_columns_including_nulls(spark):
    target_df = make_df(
        spark, TEXT_SCHEMA, [(1, "a", "b"), (2, None, "b"), (3, "a", "b")]
    )
    batch_df = make_df(
        spark, TEXT_SCHEMA, [(1, None, "new"), (2, None, "new"), (4, "x", None)]
    )
    expected_upserted = [
        (1, None, "b", "updated"),
        (2, None, "b", "unchanged"),
        (4, "x", None, "inserted"),
    ]
    assert (
        values(get_upserted_rows(target_df, batch_df, ["k"], ["a"]))
        == expected_upserted
    )
    assert values(upsert(target_df, batch_df, ["k"], ["a"])) == sorted(
        [*expected_upserted, (3, "a", "b", "kept")]
    )


def test_upsert_supports_insert_only_and_conditional_updates(spark):
    target_df = make_df(spark, TEXT_SCHEMA, [(1, "m", "old"), (2, "m", "old")])
    batch_df = make_df(spark, TEXT_SCHEMA, [(1, "a", "new"), (2, "z", "new")])
    assert values(upsert(target_df, batch_df, ["k"], []), "b") == ["old", "old"]
    conditional_df = upsert(target_df, batch_df, ["k"], {"b": "_new_a > a"})
    assert values(conditional_df) == [
        (1, "m", "old", "unchanged"),
        (2, "m", "new", "updated"),
    ]


def test_update_applies_to_all_matches_and_sets_audit_columns_only_on_change(spark):
    target_df = make_df(
        spark, TEXT_SCHEMA, [(1, "x", "old"), (1, None, "old"), (2, "y", "old")]
    )
    changes_df = make_df(spark, TEXT_SCHEMA, [(1, "x", None), (3, "z", None)]).drop("b")
    assert values(update(target_df, changes_df, ["k"], {"b": lit("now")})) == [
        (1, "x", "now", "updated"),
        (1, "x", "old", "unchanged"),
        (2, "y", "old", "kept"),
    ]


@pytest.mark.parametrize("partitions", [1, 5])
def test_sequential_keys_follow_sort_order_regardless_of_partitioning(
    many_tasks, partitions
):
    rows = generate_skewed_rows()
    keyed_df = assign_sequential_keys(
        make_df(many_tasks, KEYED_SCHEMA, rows).repartition(partitions),
        ["v", "id"],
        "key",
        first=11,
    )
    sorted_rows = sorted(rows, key=lambda row: (row[2], row[0]))
    assert values(keyed_df, "key", "id") == [
        (key, row[0]) for key, row in enumerate(sorted_rows, start=11)
    ]


@pytest.mark.parametrize("group", [["k"], []])
def test_running_aggregates_span_partitions_of_skewed_group(many_tasks, group):
    rows = generate_skewed_rows()
    value_col = col("v")
    result_df = with_running_aggregates(
        make_df(many_tasks, KEYED_SCHEMA, rows),
        group,
        ["id"],
        total=running_sum(value_col),
        top=running_max(value_col),
    )
    preceding_frames = [
        [v for _, other_k, v in rows[:n] if other_k == k or not group]
        for n, k, _ in rows
    ]
    expected = [
        (n, sum(frame) if frame else None, max(frame, default=None))
        for n, frame in enumerate(preceding_frames)
    ]
    assert values(result_df, "id", "total", "top") == expected


def test_ties_share_rank_in_skewed_group(many_tasks):
    rows = [row for row in generate_skewed_rows() if row[1] is not None]
    expected = [
        (n, 1 + sum(other_k == k and other_v > v for _, other_k, other_v in rows))
        for n, k, v in rows
    ]
    assert (
        values(
            with_rank(make_df(many_tasks, KEYED_SCHEMA, rows), ["k"], "v", "rank"),
            "id",
            "rank",
        )
        == expected
    )


def test_reverting_to_earlier_state_creates_new_scd2_version(spark):
    states = [
        (1, f"2024-01-0{day}", state)
        for day, state in enumerate(["a", "a", None, None, None, "a"], start=1)
    ]
    states_df = make_df(
        spark, {"k": "bigint", "start_dt": "date", "state": "string"}, states
    )
    assert values(build_scd2_versions(states_df, "k", ["state"]).drop("k")) == [
        ("2024-01-01", "a", 1, "2024-01-02", "N", 2),
        ("2024-01-03", None, 2, "2024-01-05", "N", 3),
        ("2024-01-06", "a", 3, OPEN_END_DATE, "Y", 1),
    ]


def test_point_in_time_lookup_handles_short_and_long_histories(many_tasks):
    rng = Random(3)

    def make_version(version_no, key):
        start = date(2020, 1, 1) + timedelta(rng.randrange(1500))
        return (
            version_no,
            key,
            start,
            None if key == 2 else start + timedelta(rng.randrange(-3, 40)),
        )

    versions = [
        make_version(n, 0 if n < 3 * SHORT_HISTORY_THRESHOLD else 1 + n % 3)
        for n in range(4 * SHORT_HISTORY_THRESHOLD)
    ]
    rows = [
        (n, rng.choice((0, 0, 1, 2, 9, None)), date(2020, 1, 1) + timedelta(n))
        for n in range(1600)
    ]
    result_df = with_valid_version(
        make_df(many_tasks, {"id": "bigint", "k": "bigint", "day": "date"}, rows),
        make_df(
            many_tasks,
            {"number": "bigint", "k": "bigint", "start_dt": "date", "end_dt": "date"},
            versions,
        ),
        "k",
        "day",
        col("number"),
    )
    assert values(result_df, "id", "valid") == [
        (
            n,
            max(
                (
                    v
                    for v, key, start, end in versions
                    if key == k and start <= day <= (end or day)
                ),
                default=None,
            ),
        )
        for n, k, day in rows
    ]


def test_connected_components_of_long_chain_and_star_graph(spark):
    chain = Random(5).sample(range(100), 100)
    star_edges = [(500, node) for node in range(200, 260)]
    edges_df = make_df(
        spark,
        {"a": "bigint", "b": "bigint"},
        [*zip(chain, chain[1:]), *star_edges, *star_edges, (900, 900)],
    )
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in (*range(201, 260), 500)
    ]
    assert values(find_connected_components(edges_df)) == expected
