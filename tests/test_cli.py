"""End-to-end tests of the warehouse CLI. The files are synthetic, and one line is intentionally malformed."""

import pytest

from layered_mart.cli import main
from tests.rows import (
    VALID_CSV_LINE,
    make_fact,
    store,
    values,
    make_csv_line_with_field,
)


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()
    (folder / "1.csv").write_text(
        "\n".join(
            [
                "header",
                VALID_CSV_LINE,
                make_csv_line_with_field("order_src_id", "2"),
                "junk",
            ]
        )
    )
    return folder


def test_load_check_query_and_repair(spark, warehouse, inbox, tmp_path, capsys):
    def run_command(name, *args):
        return (
            main([name, warehouse.root, *map(str, args)], spark),
            capsys.readouterr().out,
        )

    assert run_command("load", "--global", inbox, "--run-time", "2024-02-01")[0] == 0
    with pytest.raises(SystemExit, match="never reach the mart"):
        run_command("load", "--global", inbox, "--run-time", "2024-01-31")
    _, report = run_command("status")
    assert (
        "2024-01-31" in report
        and "full_load" in report
        and "1 fields instead of 15" in report
    )

    store(warehouse, "mart_fact", make_fact(None, 9, "2024-01-31"))
    exit_code, report = run_command("check")
    assert (
        exit_code == 1
        and "mart facts that differ from the core: 1" in report
        and "dangling keys: 0" in report
    )
    assert run_command("repair") == (0, "repaired 1 facts\n")
    assert run_command("backfill", "2024-01-01", "2024-03-31") == (
        0,
        "rebuilt 2 facts\n",
    )
    assert "/mart_fact/write=000001" in run_command("tidy")[1]

    revenue_by_city_sql = "SELECT city, order_quarter, sum(revenue) AS revenue FROM mart_fact JOIN mart_geo USING (geo_id)"
    run_command(
        "sql", f"{revenue_by_city_sql} GROUP BY ALL", "--output", tmp_path / "report"
    )
    assert values(spark.read.parquet(str(tmp_path / "report"))) == [
        ("State", "2024-01-01", 20)
    ]

    run_command("reset", "global")
    assert warehouse.load_log.state("clean_global").status == "PENDING"


def test_loads_only_new_files_and_propagates_corrections_to_mart(
    spark, warehouse, inbox
):
    args = [
        "load",
        warehouse.root,
        "--local",
        str(inbox),
        "--new-files-only",
        "--corrections",
    ]
    main(args, spark)
    (inbox / "2.csv").write_text(
        "header\n"
        + make_csv_line_with_field("revenue", "12").replace("2024-01-31", "2023-12-31")
    )
    main(args, spark)
    assert warehouse.read("csv_rows").count() == 3
    facts = warehouse.read("mart_fact").join(warehouse.read("mart_time"), "time_id")
    assert values(facts, "order_id", "order_dt", "cal_year", "revenue") == [
        (1, "2023-12-31", 2023, 12),
        (2, "2024-01-31", 2024, 10),
    ]


def test_strict_load_rejects_malformed_file_with_nonzero_exit_code(
    spark, warehouse, inbox
):
    assert main(["load", warehouse.root, "--local", str(inbox), "--strict"], spark) == 1
    assert warehouse.table("source_local").is_empty()


def test_builtin_job_prints_result(spark, odd_archive, capsys):
    assert main(["job", "check_duplicate_facts", odd_archive], spark) == 0
    assert "copies" in capsys.readouterr().out


def test_files_can_be_queried_without_loading(spark, warehouse, inbox, capsys):
    (inbox / "2.csv").write_text(f"header\n{VALID_CSV_LINE}")
    args = ["sql", warehouse.root, "SELECT sum(revenue) FROM local_files", "--local"]
    assert (
        main([*args, str(inbox / "2.csv")], spark) == 0
        and "10.00" in capsys.readouterr().out
    )
    with pytest.raises(Exception, match="1.csv, line 4"):
        main([*args, str(inbox)], spark)
