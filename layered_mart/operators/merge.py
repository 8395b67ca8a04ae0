"""Upsert and update transformations that merge a source batch into a target DataFrame.

Every result has the merged columns and ``action``: 'inserted', 'updated' (a value changed),
'unchanged' (matched, but equal) or 'kept' (not in the source). Value comparisons are null-safe.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from layered_mart.operators.lookup import join_lookup

# The columns to update when a key matches: a list, or a mapping from column to SQL update condition.
# Conditions reference target columns by name and source columns as _new_<name>.
OverwriteSpec = Sequence[str] | Mapping[str, str]


def upsert(
    target: DataFrame,
    source: DataFrame,
    key_cols: Sequence[str],
    overwrite: OverwriteSpec,
) -> DataFrame:
    """Insert unmatched source rows and update the ``overwrite`` columns of matched rows, even with nulls.

    Keys must be unique on both sides. Overwriting every column gives an SCD Type 1 merge, and
    overwriting none gives an insert-only merge.
    """
    return _merge(target, source, key_cols, overwrite, "full_outer")


def get_upserted_rows(
    target: DataFrame,
    source: DataFrame,
    key_cols: Sequence[str],
    overwrite: OverwriteSpec,
) -> DataFrame:
    """Return the result of ``upsert`` for only the keys present in ``source``."""
    return _merge(target, source, key_cols, overwrite, "left")


def get_matched_rows(
    target: DataFrame,
    source: DataFrame,
    key_cols: Sequence[str],
    overwrite: OverwriteSpec,
) -> DataFrame:
    """Return the unmodified target rows that match ``source``, with the ``action`` that ``upsert`` would take."""
    joined = target.join(_prepare_merge_source(source, key_cols), list(key_cols))
    return joined.selectExpr(
        *target.columns,
        f"{_merge_action_sql(_get_update_conditions(overwrite))} AS action",
    )


def _get_update_conditions(overwrite: OverwriteSpec) -> Mapping[str, str]:
    return (
        overwrite
        if isinstance(overwrite, Mapping)
        else dict.fromkeys(overwrite, "true")
    )


def _merge(
    target: DataFrame,
    source: DataFrame,
    key_cols: Sequence[str],
    overwrite: OverwriteSpec,
    how: str,
) -> DataFrame:
    conditions = _get_update_conditions(overwrite)
    joined = _prepare_merge_source(source, key_cols).join(
        target.selectExpr(*source.columns, "true AS _held"), list(key_cols), how
    )
    value_exprs = (
        f"IF(_held IS NULL OR _offered AND ({conditions.get(name, 'false')}), _new_{name}, {name}) AS {name}"
        for name in source.columns
        if name not in key_cols
    )
    return joined.selectExpr(
        *key_cols,
        *value_exprs,
        f"IF(_held IS NULL, 'inserted', {_merge_action_sql(conditions)}) AS action",
    )


def update(
    target: DataFrame,
    source: DataFrame,
    key_cols: Sequence[str],
    audit_values: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Update matching target rows with the non-key columns of ``source``, whose keys must be unique.

    The target may have duplicate keys. ``audit_values`` are set only on rows where a value actually changes.
    """
    value_cols = [column for column in source.columns if column not in key_cols]
    updated = join_lookup(
        target, _prepare_merge_source(source, key_cols), key_cols
    ).selectExpr(
        *(
            (
                f"IF(_offered, _new_{name}, {name}) AS {name}"
                if name in value_cols
                else name
            )
            for name in target.columns
        ),
        f"{_merge_action_sql(dict.fromkeys(value_cols, 'true'))} AS action",
    )
    return update_where(updated, expr("action = 'updated'"), audit_values or {})


def update_where(
    df: DataFrame, condition: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Set columns on the rows that satisfy ``condition``, which is evaluated against the pre-update values."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in values.items()
        }
    )


def _prepare_merge_source(source: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    select_exprs = (
        column if column in key_cols else f"{column} AS _new_{column}"
        for column in source.columns
    )
    return source.selectExpr(*select_exprs, "true AS _offered")


def _merge_action_sql(conditions: Mapping[str, str]) -> str:
    predicates = (
        f"({condition}) AND {name} IS DISTINCT FROM _new_{name}"
        for name, condition in conditions.items()
    )
    has_changes_sql = " OR ".join(predicates) or "false"
    return f"CASE WHEN _offered IS NULL THEN 'kept' WHEN {has_changes_sql} THEN 'updated' ELSE 'unchanged' END"
