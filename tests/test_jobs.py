"""Compare each built-in job with its reference SQL, where available, on three archives."""

from concurrent.futures import Future, ThreadPoolExecutor
from importlib.resources import files
from typing import NamedTuple

import pytest

from layered_mart.jobs import get_expected_sql
from layered_mart.jobs.catalog import discover_jobs
from tests.odd_archive import write_archive
from tests.sql_check import QueryResult, assert_results_equal, collect_result, query

JOBS_WITH_SQL = [
    name
    for name in discover_jobs()
    if (files("layered_mart.jobs") / "sql" / f"{name}.sql").is_file()
]
# Jobs that generate surrogate keys, which the reference SQL cannot predict: job -> (key column, target table).
NEW_KEYS = {
    "core_geo_load": ("geo_id", "core_geo"),
    "core_supplier_load": ("supplier_id", "core_supplier"),
    "inferred_suppliers": ("supplier_id", "core_supplier"),
    "core_buyer_load": ("buyer_id", "core_buyer"),
    "core_branch_load": ("branch_id", "core_branch"),
    "core_time_load": ("time_id", "core_time"),
    "core_product_scd2_load": ("product_id", "core_product"),
    "product_scd2_latest_variant": ("product_id", "core_product"),
    "core_fact_load": ("transaction_id", "core_fact"),
    "mart_fact_merge": ("fact_id", "mart_fact"),
    "mart_fact_repair": ("fact_id", "mart_fact"),
}
NON_SQL_COLUMNS = {
    **{name: [key] for name, (key, _) in NEW_KEYS.items()},
    "fact_time_key_repair": ["time_id"],
    "late_member_rekey": ["new_id"],
    "source_load_failure_log": ["error_message"],
    "load_log_status": ["error_message"],
}


class JobResults(NamedTuple):
    data_dir: str
    results: dict[str, Future[QueryResult]]


@pytest.fixture(scope="module", params=["ordinary", "odd", "empty"])
def outcomes(request, spark, spark_at_scale, test_data, odd_archive, tmp_path_factory):
    """Run the selected jobs concurrently on one archive. The edge-case archive uses the large-table code paths."""
    session, data_dir = {
        "ordinary": (spark, str(test_data / "sf0.001")),
        "odd": (spark_at_scale, odd_archive),
        "empty": (spark, write_archive(tmp_path_factory.mktemp("empty"), {})),
    }[request.param]
    cases = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    selected_jobs = dict.fromkeys(
        case["job"] for case in cases if case.get("outcomes") == request.param
    )

    def run_job(name: str) -> QueryResult:
        return collect_result(discover_jobs()[name](session, data_dir))

    pool = ThreadPoolExecutor(max(spark.sparkContext.defaultParallelism // 2, 1))
    yield JobResults(
        data_dir, {name: pool.submit(run_job, name) for name in selected_jobs}
    )
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(outcomes, job):
    expected = query(outcomes.data_dir, get_expected_sql(job))
    assert_results_equal(
        outcomes.results[job].result(), expected, NON_SQL_COLUMNS.get(job, ())
    )


@pytest.mark.parametrize("job", NEW_KEYS)
def test_existing_surrogate_keys_are_preserved_and_new_keys_are_higher(outcomes, job):
    key_col, table = NEW_KEYS[job]
    rows = [row.asDict() for row in outcomes.results[job].result().rows]
    existing = query(outcomes.data_dir, f"SELECT * FROM {table}")
    identifier_col = list(existing.types)[1]
    existing_by_key = {row[key_col]: row[identifier_col] for row in existing.rows}
    assert len({row[key_col] for row in rows}) == len(rows)
    for row in rows:
        if row.get("is_new", row.get("action", "inserted") == "inserted"):
            assert row[key_col] > max(existing_by_key, default=0)
        else:
            assert existing_by_key[row[key_col]] == row[identifier_col]
