"""Stage intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from layered_mart.storage.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# A row group is read by a single task, and at Parquet's default size it holds millions of sales.
SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(8 << 20)}
# Write options for full sales rows. Their string values repeat, so dictionary encoding stays enabled.
COMPRESSED_WRITE_OPTIONS = {
    **SMALL_ROW_GROUP_OPTIONS,
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
# For other rows, dictionary encoding costs more than it saves in a file that is read once or twice.
_PLAIN_ENCODING_OPTIONS = {"parquet.enable.dictionary": "false"}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return _get_local_temp_folder().name


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is deleted on exit."""
    return tempfile.TemporaryDirectory(
        prefix="layered-mart-", ignore_cleanup_errors=True
    )


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def observe_metrics(
    rows: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    """Collect aggregate metrics during the next action on ``rows``, avoiding an extra pass over the data.

    Do not shuffle the result: retried tasks are counted exactly once only in a job's final stage.
    """
    observation = Observation()
    aliased_metrics = (metric.alias(name) for name, metric in metrics.items())
    return (
        rows.observe(observation, expr("count(1) AS row_count"), *aliased_metrics),
        observation,
    )


@dataclass(frozen=True)
class StagedRows:
    """Materialized rows and the metrics collected while writing them."""

    rows: DataFrame
    figures: dict

    @property
    def count(self) -> int:
        return self.figures["row_count"]


class ScratchSpace:
    """A temporary folder for intermediate results, deleted when its ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._name = f"scratch-{uuid.uuid4().hex}"
        self._parent: str | None = None

    def new_path(self) -> str:
        """Return an unused path in the scratch folder."""
        self._parent = self._parent or get_shared_folder(self._spark)
        return f"{self._parent}/{self._name}/{uuid.uuid4().hex}"

    def stage(
        self,
        rows: DataFrame,
        *,
        compact: bool = False,
        only: str = "true",
        **metrics: Column,
    ) -> StagedRows:
        """Materialize ``rows`` for reuse. The result has truncated lineage and a known size.

        Use ``compact`` for wide rows with repeated values. Rows that fail the ``only`` predicate
        are included in the count and metrics, but are not written.
        """
        path = self.new_path()
        rows, observation = observe_metrics(rows, metrics)
        rows.filter(only).write.options(
            **(COMPRESSED_WRITE_OPTIONS if compact else _PLAIN_ENCODING_OPTIONS)
        ).parquet(path)
        staged = StagedRows(
            self._spark.read.schema(rows.schema).parquet(path), observation.get
        )
        return (
            staged if staged.count else StagedRows(staged.rows.limit(0), staged.figures)
        )

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_) -> None:
        if self._parent:
            Folder(self._spark, self._parent).remove(self._name)


def materialize(rows: DataFrame, **metrics: Column) -> StagedRows:
    """Stage rows without cleanup, like a checkpoint, because a lazy result will read the files later."""
    return ScratchSpace(rows.sparkSession).stage(rows, **metrics)
