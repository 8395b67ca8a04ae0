"""Load CSV lines into the landing layer as typed rows, from the archive or directly from ``read_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from layered_mart.operators.lookup import join_lookup
from layered_mart.plans.warehouse import Run
from layered_mart.session import run_concurrently
from layered_mart.sources.csv_files import (
    IS_DATA_LINE,
    summarise_file_validation,
    stage_parsed_lines,
)


def land_lines(run: Run, lines: DataFrame) -> DataFrame:
    """Write valid lines as typed rows, quarantine malformed lines, and return this run's rows."""
    with run.step("land_csv_lines") as step:
        data_lines = stage_parsed_lines(step.scratch, lines).filter(IS_DATA_LINE)
        step.rows, step.details["rejected"] = run_concurrently(
            run.spark,
            lambda: run.record("csv_rows", data_lines.filter("reason IS NULL")),
            lambda: run.quarantine("csv_rows", data_lines),
        )
    return run.recorded("csv_rows")


def land_valid_files(run: Run, lines: DataFrame) -> DataFrame:
    """Load only files with no malformed lines and return this run's rows.

    Each file's validation result is recorded in ``csv_files``, including the first error for rejected files.
    """
    with run.step("land_csv_files") as step:
        parsed = stage_parsed_lines(step.scratch, lines)
        data_lines = parsed.filter(IS_DATA_LINE)
        file_results = step.scratch.stage(summarise_file_validation(parsed)).rows
        valid_files = file_results.filter("malformed_lines = 0").select("file_name")
        step.rows, step.details["rejected"], step.details["files"] = run_concurrently(
            run.spark,
            lambda: run.record(
                "csv_rows",
                join_lookup(data_lines, valid_files, ["file_name"], "left_semi"),
            ),
            lambda: run.quarantine("csv_rows", data_lines),
            lambda: run.record("csv_files", file_results),
        )
    return run.recorded("csv_rows")
