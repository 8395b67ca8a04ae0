"""Run log reports. They accept either a warehouse's own log or an exported one."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    desc_nulls_last,
    lit,
    max_by,
    translate,
    trim,
    when,
)

from layered_mart.functions.values import row_count
from layered_mart.operators.dedupe import top_n_per_group
from layered_mart.operators.running import running_min, with_running_aggregates
from layered_mart.plans.logs import FAILED, FULL_LOAD, STARTED, SUCCESS


def _normalize_status() -> Column:
    """Trim and uppercase the status. Only ASCII is converted, so Unicode case mapping cannot cause false matches."""
    return translate(trim("status_message"), ascii_lowercase, ascii_uppercase)


def get_latest_entries(run_log: DataFrame, count: int = 10) -> DataFrame:
    """Return the latest ``count`` entries for each step, ranked by ``recency``."""
    newest_first = [desc_nulls_last("execution_time"), desc("log_id")]
    return top_n_per_group(
        run_log, ["procedure_name"], newest_first, count, "recency"
    ).select(
        "log_id",
        "procedure_name",
        "recency",
        "execution_time",
        "rows_inserted",
        "status_message",
    )


def find_incomplete_runs(run_log: DataFrame) -> DataFrame:
    """Return runs without a successful full load, with their last step and the time of the next complete run."""
    runs = (
        run_log.filter("execution_time IS NOT NULL")
        .groupBy("execution_time")
        .agg(
            row_count().alias("entries"),
            coalesce(F.sum("rows_inserted"), lit(0)).alias("rows_inserted"),
            (
                count_if(
                    (col("procedure_name") == FULL_LOAD)
                    & (_normalize_status() == SUCCESS)
                )
                > 0
            ).alias("complete"),
            max_by("procedure_name", "log_id").alias("last_procedure"),
            max_by("status_message", "log_id").alias("status_message"),
        )
    )
    complete_run_time = when(col("complete"), col("execution_time"))
    runs = with_running_aggregates(
        runs,
        [],
        [desc("execution_time")],
        next_complete_time=running_min(complete_run_time),
    )
    outcome = (
        when(_normalize_status().startswith(FAILED), "failed")
        .when(_normalize_status() == STARTED, "hanging")
        .otherwise("unknown")
    )
    return runs.filter("NOT complete").select(
        "execution_time",
        "entries",
        "rows_inserted",
        "last_procedure",
        outcome.alias("outcome"),
        "next_complete_time",
    )


def summarise_step_health(run_log: DataFrame) -> DataFrame:
    """Return each step's counts of successful, failed and hung executions, rows loaded and last success time."""
    succeeded = _normalize_status() == SUCCESS
    return run_log.groupBy("procedure_name").agg(
        row_count().alias("entries"),
        count_if(succeeded).alias("successes"),
        count_if(_normalize_status().startswith(FAILED)).alias("failures"),
        count_if(_normalize_status() == STARTED).alias("hanging"),
        coalesce(F.sum(when(succeeded, col("rows_inserted"))), lit(0)).alias(
            "rows_inserted"
        ),
        F.max(when(succeeded, col("execution_time"))).alias("last_success_time"),
    )
