"""Compare a query's result with the output of its SQL specification in DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallymill.specs import load_specification


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with each Parquet table in `data_dir` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    return pa.table(connect_duckdb(data_dir).sql(sql))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return the rows sorted with float columns last, so rounding error can only affect the order of ties."""
    sort_columns = sorted(
        table.column_names,
        key=lambda name: pa.types.is_floating(table.schema.field(name).type),
    )
    sorted_table = table.sort_by([(name, "ascending") for name in sort_columns])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def assert_tables_equal(found: pa.Table, wanted: pa.Table) -> None:
    """Assert that column names, column order, types and rows all match, ignoring row order."""
    schemas = [
        [(field.name, str(field.type)) for field in table.schema]
        for table in (found, wanted)
    ]
    assert schemas[0] == schemas[1], f"columns {schemas[0]}, expected {schemas[1]}"
    for row, expected in zip(_sorted_rows(found), _sorted_rows(wanted)):
        assert row == expected or all(
            map(_values_match, row, expected)
        ), f"row {row}, expected {expected}"
    assert (
        found.num_rows == wanted.num_rows
    ), f"{found.num_rows} rows, expected {wanted.num_rows}"


def assert_meets_specification(
    result: DataFrame, name: str, data_dir: str | Path
) -> None:
    assert_tables_equal(result.toArrow(), run_sql(data_dir, load_specification(name)))
