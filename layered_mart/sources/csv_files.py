"""Read sales CSV files and validate them against their declared schema.

Spark's CSV reader accepts values that must be rejected (stray quotes, ``1e3``, ``1,204.50``),
validates only the columns that a query uses, and does not report line numbers. Files are therefore
read as text, in splits, and validated with built-in expressions. Parsing rules:

* Line 1 is a header and is skipped without validation.
* Every other line is one record of 15 comma-separated fields with RFC 4180 quoting.
* An empty unquoted field is null; ``""`` is the empty string and is valid only in string columns.
* Spaces around numbers and dates are ignored; strings are not trimmed.
* Decimals are rounded half away from zero and must then fit their column's precision.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    min_by,
    monotonically_increasing_id,
    raise_error,
    struct,
    when,
)
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from layered_mart.functions.values import row_count, sql_literal
from layered_mart.operators.lookup import join_lookup
from layered_mart.schemas import COMMON_SALES_SCHEMA
from layered_mart.sources.feeds import Feed, union_all
from layered_mart.storage.scratch import ScratchSpace

IS_DATA_LINE = "line_no != 1"

_FILE_KEY = ("source_entity", "file_name")
_SPLIT_KEY = (*_FILE_KEY, "split_start")
# A delimiter that never occurs in sales files, so Spark's CSV reader skips the header without splitting lines.
_NO_SEPARATOR = "\x1f\x1e\x1d\x1c"
# Matches one field and its trailing comma. Possessive quantifiers prevent a stack overflow on long fields.
_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'
# The pattern a raw value must match before it is cast to each type.
_TYPE_PATTERNS = {
    "bigint": r"[+-]?[0-9]++",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "decimal": r"[+-]?[0-9]++(?:\.[0-9]++)?",
}


def read_sales(spark: SparkSession, feed: Feed, path: str) -> DataFrame:
    """Read one feed's files in place, returning ``file_name`` and the 15 sales columns.

    A malformed line fails every query, whichever rows and columns it selects. The error gives the file and line.
    """
    error_sql = "concat(file_name, ', line ', first_malformed_line, ': ', first_error)"
    first_error = (
        validate_files(spark, feed, path).selectExpr(f"min({error_sql})").scalar()
    )
    all_files_valid = when(first_error.isNull(), True).otherwise(
        raise_error(first_error)
    )
    return _scan_sales_files(spark, feed, path).filter(all_files_valid)


def read_sales_except(
    spark: SparkSession, feed: Feed, path: str, excluded_files: DataFrame
) -> DataFrame:
    """Read one feed's files except ``excluded_files``, which must include every file that fails ``validate_files``."""
    return join_lookup(
        _scan_sales_files(spark, feed, path),
        excluded_files.select("file_name"),
        ["file_name"],
        "left_anti",
    )


def _scan_sales_files(spark: SparkSession, feed: Feed, path: str) -> DataFrame:
    reader = spark.read.options(
        header=True, sep=_NO_SEPARATOR, quote="", recursiveFileLookup=True
    )
    lines = (
        reader.schema("line string")
        .csv(path)
        .selectExpr("_metadata.file_path AS file_name", "line")
    )
    return parse_lines(lines).selectExpr("file_name", *_alias_feed_columns(feed))


def validate_files(spark: SparkSession, feed: Feed, path: str) -> DataFrame:
    """Validate files in one pass without staging, returning the same summary as ``summarise_file_validation``.

    Each split's valid lines are aggregated to one row before the shuffle. A blank first line counts as
    malformed here, because Spark's reader would treat the next line as the header.
    """
    lines = text_lines(spark.read, feed, path).withColumn(
        "_position", monotonically_increasing_id()
    )
    error_details = struct(
        "_position", "reason", col("line").rlike(r"^[\x00- ]*$").alias("blank")
    )
    line_groups = parse_lines(lines).groupBy(
        *_SPLIT_KEY, when(col("reason").isNotNull(), error_details).alias("fault")
    )
    line_groups = line_groups.agg(
        F.min("_position").alias("_first"), row_count().alias("lines")
    )
    line_groups = line_groups.withColumn(
        "place", col("_first") - F.min("_first").over(Window.partitionBy(*_SPLIT_KEY))
    )
    is_malformed = expr(
        "fault.blank OR (fault IS NOT NULL AND split_start + place > 0)"
    )
    error = when(is_malformed, struct("place", "fault.reason"))
    split_stats = line_groups.groupBy(*_SPLIT_KEY).agg(
        F.sum("lines").alias("lines"),
        count(error).alias("faults"),
        F.min(error).alias("fault"),
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy(*_FILE_KEY).orderBy("split_start")
    )
    split_stats = split_stats.withColumn(
        "line_no", cumulative_lines - col("lines") + col("fault.place") + 1
    )
    return _with_status(
        split_stats.groupBy("file_name").agg(
            (F.sum("lines") - 1).alias("data_lines"),
            F.sum("faults").alias("malformed_lines"),
            F.min("line_no").alias("first_malformed_line"),
            min_by("fault.reason", "line_no").alias("first_error"),
        )
    )


def read_lines(spark: SparkSession, paths: Mapping[Feed, str]) -> DataFrame:
    """Read the raw lines at each feed's path (a file, folder or glob pattern) for landing."""
    return union_all(text_lines(spark.read, feed, path) for feed, path in paths.items())


def text_lines(
    reader: DataFrameReader | DataStreamReader, feed: Feed, path: str
) -> DataFrame:
    """Read unnumbered lines with their source file and split offset. Supports batch and streaming readers."""
    lines = reader.option("recursiveFileLookup", "true").text(path)
    return lines.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        f"{sql_literal(feed.entity)} AS source_entity",
        "value AS line",
    )


def stage_parsed_lines(scratch: ScratchSpace, lines: DataFrame) -> DataFrame:
    """Parse lines, including headers, and stage them for reuse. Adds ``line_no`` to ``text_lines`` output."""
    parsed = parse_lines(lines)
    return (
        scratch.stage(parsed).rows
        if "line_no" in lines.columns
        else _stage_numbered(scratch, parsed)
    )


def _stage_numbered(scratch: ScratchSpace, lines: DataFrame) -> DataFrame:
    """Number lines from 1 within each file, without shuffling them or reading a whole file in one task.

    A task reads a split sequentially, so a line's number is its position in the split plus
    the line count of the file's earlier splits. Spark may split a file differently in every job, so
    positions and counts both come from the staged copy.
    """
    staged = scratch.stage(
        lines.withColumn("_position", monotonically_increasing_id())
    ).rows
    split_sizes = staged.groupBy(*_SPLIT_KEY).agg(
        F.min("_position").alias("_first"), row_count().alias("_lines")
    )
    cumulative_lines = F.sum("_lines").over(
        Window.partitionBy(*_FILE_KEY).orderBy("split_start")
    )
    offsets = split_sizes.select(
        *_SPLIT_KEY,
        (cumulative_lines - col("_lines") - col("_first") + 1).alias("_shift"),
    )
    with_offsets = join_lookup(staged, scratch.stage(offsets).rows, _SPLIT_KEY, "inner")
    return with_offsets.withColumn("line_no", expr("_position + _shift")).drop(
        "split_start", "_position", "_shift"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` of either feed into typed columns, and set ``reason`` if it is malformed.

    The two geography fields are named ``location`` and ``city``. The raw text is retained only for
    malformed lines, whose parsed values must not be used.
    """
    quoted_fields_sql = (
        f"regexp_extract_all(concat(line, ','), {sql_literal(_FIELD_PATTERN)}, 1)"
    )
    fields_sql = f"IF(contains(line, '\"'), {quoted_fields_sql}, split(line, ',', -1))"
    raw_columns = {name: f"_raw_{name}" for name in COMMON_SALES_SCHEMA}
    elements_sql = ", ".join(
        f"get(_fields, {position})" for position in range(len(raw_columns))
    )
    # The single-row generators stop the optimiser from inlining these expressions at every use. That
    # would make the generated code too large for the JVM to compile, and several times slower.
    tokenized = lines.selectExpr("*", f"stack(1, {fields_sql}) AS _fields")
    tokenized = tokenized.selectExpr(
        "*", f"stack(1, {elements_sql}) AS ({', '.join(raw_columns.values())})"
    )
    typed = tokenized.selectExpr(
        "*",
        *(
            f"{_cast_field(raw_columns[name], dtype)} AS {name}"
            for name, dtype in COMMON_SALES_SCHEMA.items()
        ),
    )
    error_checks = {
        "line = ''": "'blank line'",
        "contains(line, '\"') AND array_join(_fields, ',') != line": "'broken quoting'",
        f"size(_fields) != {len(raw_columns)}": f"concat(size(_fields), ' fields instead of {len(raw_columns)}')",
        **{
            f"{name} IS NULL AND {raw_columns[name]} != ''": f"'invalid {name}'"
            for name, dtype in COMMON_SALES_SCHEMA.items()
            if dtype != "string"
        },
    }
    reason_sql = f"CASE {' '.join(f'WHEN {condition} THEN {message}' for condition, message in error_checks.items())} END"
    validated = typed.withColumn("reason", expr(reason_sql))
    return validated.withColumn("line", expr("IF(reason IS NULL, NULL, line)")).drop(
        "_fields", *raw_columns.values()
    )


def _cast_field(field: str, dtype: str) -> str:
    if dtype == "string":
        unquoted = f"replace(substring({field}, 2, length({field}) - 2), '\"\"', '\"')"
        return f"CASE WHEN startswith({field}, '\"') THEN {unquoted} WHEN {field} != '' THEN {field} END"
    pattern = sql_literal(rf'^"? *+{_TYPE_PATTERNS[dtype.partition("(")[0]]} *+"?\z')
    return (
        f"IF({field} RLIKE {pattern}, try_cast(btrim({field}, ' \"') AS {dtype}), NULL)"
    )


def select_feed_rows(feed: Feed, rows: DataFrame) -> DataFrame:
    """Filter parsed rows to one feed and apply that feed's column names."""
    feed_rows = rows.filter(col("source_entity") == feed.entity)
    return feed_rows.selectExpr("file_name", "line_no", *_alias_feed_columns(feed))


def _alias_feed_columns(feed: Feed) -> list[str]:
    return [
        f"{common_name} AS {alias}"
        for common_name, alias in zip(COMMON_SALES_SCHEMA, feed.file_columns)
    ]


def summarise_file_validation(parsed: DataFrame) -> DataFrame:
    """Return each file's line counts, first error and status (FAILED if any data line is malformed)."""
    malformed_line_no = expr(
        f"IF({IS_DATA_LINE} AND reason IS NOT NULL, line_no, NULL)"
    )
    file_stats = parsed.groupBy("file_name").agg(
        count_if(expr(IS_DATA_LINE)).alias("data_lines"),
        count(malformed_line_no).alias("malformed_lines"),
        F.min(malformed_line_no).alias("first_malformed_line"),
        min_by("reason", malformed_line_no).alias("first_error"),
    )
    return _with_status(file_stats)


def _with_status(file_stats: DataFrame) -> DataFrame:
    return file_stats.selectExpr(
        "*",
        "IF(malformed_lines > 0, 'FAILED', 'SUCCESS') AS status",
        "IF(malformed_lines > 0, 0, data_lines) AS loaded_rows",
    )
