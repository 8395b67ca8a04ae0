"""Helpers for running Arrow UDFs over a text column and adding the results to a DataFrame with any schema."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
)

from layered_mart.llm.words import SLICE_BYTES, slices
from layered_mart.storage.files import Folder
from layered_mart.storage.scratch import new_shared_path

_SHIPPED_CONTEXTS: weakref.WeakSet = weakref.WeakSet()
_SHIP_LOCK = threading.Lock()


def make_text_udf(
    spark: SparkSession,
    compute: Callable[..., pa.Array],
    returns: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create a UDF that calls ``compute`` on Arrow arrays, the first of which holds the texts.

    Each call receives about ``slice_bytes`` of text, or a single longer text, to bound worker memory.
    Only the argument columns leave the JVM.
    """
    ship_package(spark)

    def compute_in_slices(*columns: pa.Array) -> pa.Array:
        row_slices = slices(columns[0], slice_bytes)
        return pa.concat_arrays(
            [
                compute(*(column[row_slice] for column in columns))
                for row_slice in row_slices
            ]
        )

    return arrow_udf(compute_in_slices, returns)


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names.

    The struct is expanded by a generator, so that a downstream filter on a field does not recompute it.
    """
    fields = inline(array(struct))
    passthrough_columns = rows.drop(*rows.select(fields).columns).columns
    return rows.select(
        *(col(f"`{name.replace('`', '``')}`") for name in passthrough_columns), fields
    )


def unique_column_name(rows: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def sanitized_text() -> Column:
    """Return the ``text`` column ready for decoding: null becomes an empty string, and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce("text", lit("")))


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the Python workers through the shared folder, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _SHIP_LOCK:
        # If the package is not a directory, it was submitted as an archive and the workers already have it.
        if sc in _SHIPPED_CONTEXTS or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        folder, _, file_name = (
            f"{new_shared_path(spark, package_dir.name)}.zip".rpartition("/")
        )
        Folder(spark, folder).publish(file_name, zip_buffer.getvalue())
        sc.addPyFile(Folder(spark, folder).uri(file_name))
        _SHIPPED_CONTEXTS.add(sc)
