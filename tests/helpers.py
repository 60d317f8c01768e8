"""Helpers for building small test inputs and comparing results."""

import io
import math
import zipfile
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from rooftally.sources.raw import HEADER
from rooftally.sources.tables import TABLE_SCHEMAS

NAN, INF = math.nan, math.inf
DAY_1 = date(2024, 2, 28)
DAY_2 = date(2024, 2, 29)
DAY_3, DAY_4 = date(2024, 3, 2), date(2024, 3, 3)

_DEFAULTS = {
    "run_date": DAY_1,
    "source_file": "a.csv",
    "archive_path": "inbox/a.zip",
    "landed_at": datetime(2024, 2, 28, 5),
}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named schema. Missing columns get a default or null."""
    schema = to_arrow_schema(TABLE_SCHEMAS[table_name])
    return pa.Table.from_pylist([{**_DEFAULTS, **row} for row in rows], schema)


def make_df(spark, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(tables_dir: Path, **tables: list[dict]) -> str:
    """Write all tables to ``tables_dir`` as Parquet; omitted tables are written empty."""
    tables_dir.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), tables_dir / f"{name}.parquet"
        )
    return str(tables_dir)


def make_csv_bytes(
    *lines: str, end: str = "\n", codec: str = "utf-16-le", header: str = HEADER
) -> bytes:
    """Encode a CSV file with a byte order mark, the header and ``lines``."""
    return ("\N{ZERO WIDTH NO-BREAK SPACE}" + end.join([header, *lines]) + end).encode(
        codec
    )


def delivery(file_name: str, content: bytes, run_date: date = DAY_1) -> dict:
    """Build a ``raw_files`` row."""
    return {
        "file_path": f"raw/{run_date:%Y%m%d}/{file_name}",
        "run_date": run_date,
        "content": content,
    }


def make_zip_bytes(
    entries: dict[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in entries.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def run_sql(tables_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            # Copy the data: Parquet predicate pushdown uses file statistics, which exclude NaN.
            connection.execute(
                f"CREATE TABLE {name} AS FROM '{tables_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


@contextmanager
def setting(spark, key: str, value: str):
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def to_tuples(rows) -> list[tuple]:
    """Convert a DataFrame, Arrow table or list of rows to a list of tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def _row_sort_key(row: tuple):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [value for value in row if isinstance(value, float)]
    null_mask = [value is None for value in row]
    return (
        non_floats,
        null_mask,
        [(math.isnan(v), 0.0 if math.isnan(v) else v) for v in floats],
    )


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-11, abs_tol=tolerance)
    return left == right


def assert_same_rows(actual, expected, tolerance: float = 1e-12) -> None:
    """Assert that rows match, including duplicates, ignoring order and floating-point rounding."""
    actual = sorted(to_tuples(actual), key=_row_sort_key)
    expected = sorted(to_tuples(expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        matches = (
            _values_match(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        )
        assert all(
            matches
        ), f"got {str(actual_row)[:600]}, expected {str(expected_row)[:600]}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"
