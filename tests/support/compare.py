"""Order-insensitive comparison of a DataFrame with expected rows."""

import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from yardbook.plans.sql import get_job_sql, with_common_ctes
from yardbook.sources.tables import SCHEMAS


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def _sort_key(row: tuple) -> list:
    """Build a sort key with numbers rounded so floating-point noise does not change the order.

    A small epsilon moves values away from rounding boundaries.
    """
    return [
        f"{v + 1e-9:.5f}" if isinstance(v, int | float) else f"{v}{v is None}"
        for v in row
    ]


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, int | float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-8)
    return a == b


def assert_rows(
    df: DataFrame, expected: Iterable[dict | tuple], columns: list[str] | None = None
) -> None:
    """Assert that ``df`` contains exactly the expected rows, in any order.

    Every key in an expected dict must be a column, and columns it omits must be null.
    If ``columns`` is given, it must equal ``df.columns``, and extra dict keys are ignored.
    """
    expected = list(expected)
    if columns is None:
        columns = df.columns
        missing = {
            key for row in expected if isinstance(row, dict) for key in row
        } - set(columns)
        assert not missing, f"the result lacks the columns {sorted(missing)}"
    assert df.columns == columns
    expected_rows = [
        tuple(map(row.get, columns)) if isinstance(row, dict) else row
        for row in expected
    ]
    actual_rows = [tuple(row.values()) for row in collect_rows(df)]
    for got, want in zip(
        sorted(actual_rows, key=_sort_key), sorted(expected_rows, key=_sort_key)
    ):
        mismatches = {
            c: (a, b)
            for c, a, b in zip(columns, got, want, strict=True)
            if not _values_match(a, b)
        }
        assert not mismatches, f"(got, expected) differ in {mismatches} at {got}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _run_sql(data_dir: str, statement: str):
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            conn.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return conn.sql(statement).to_arrow_table()


def sql_rows(data_dir: str, query: str) -> list[dict]:
    """Run a query in DuckDB with the common CTEs available and return its rows."""
    return _run_sql(data_dir, with_common_ctes(query)).to_pylist()


def assert_matches_sql(job, spark, data_dir: str) -> None:
    """Assert that the job's schema and rows match the result of its reference SQL."""
    expected = _run_sql(data_dir, get_job_sql(job))
    df = job(spark, data_dir)
    schemas = [df.limit(0).toArrow().schema, expected.schema]
    actual_fields, expected_fields = (
        [(f.name, f.type) for f in schema] for schema in schemas
    )
    assert (
        actual_fields == expected_fields
    ), f"got {actual_fields}, expected {expected_fields}"
    assert_rows(df, expected.to_pylist())
