"""Built-in jobs over an archive directory. Each is a function of ``(spark, data_dir)`` that returns a DataFrame.

Jobs that modify tables use a new warehouse under the shared checkpoint directory, so the archive
stays read-only. Where a job's result can be expressed in SQL, ``sql/<job>.sql`` holds a DuckDB
reference query that omits only newly generated keys and error message text.
"""

import re
from importlib.resources import files

# CTEs in sql/shared that a job's SQL can reference. Each depends only on those listed before it.
_SHARED_QUERIES = (
    "feed_lines",
    "feed_orders",
    "delivered_orders",
    "source_states",
    "clean_orders",
    "csv_records",
)


def get_expected_sql(job_name: str) -> str:
    """Return a single DuckDB query that computes a job's expected result from the archive tables."""
    sql_dir = files(__name__) / "sql"
    query = (sql_dir / f"{job_name}.sql").read_text("utf-8")
    ctes = []
    for name in reversed(_SHARED_QUERIES):
        if re.search(rf"(FROM|JOIN) {name}\b", "".join([query, *ctes])):
            ctes.insert(
                0,
                f"{name} AS (\n{(sql_dir / 'shared' / f'{name}.sql').read_text('utf-8')})",
            )
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})" if ctes else query
