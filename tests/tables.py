"""Helpers for building small test inputs and reading job output."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.sources import schemas

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
    "spark.tallymill.hotKeyRows": "5",
    "spark.tallymill.smallTableBytes": "0",
    "spark.tallymill.tileEntries": "40",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_session(spark: SparkSession, conf: Mapping[str, str]) -> SparkSession:
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def _make_arrow_table(rows: Iterable[Mapping], columns: schemas.Columns) -> pa.Table:
    arrow_types = {
        name: _ARROW_TYPES.get(sql_type)
        or pa.decimal128(*map(int, re.findall(r"\d+", sql_type)))
        for name, sql_type in columns.items()
    }
    return pa.Table.from_pylist(list(rows), pa.schema(arrow_types))


def make_df(spark: SparkSession, rows: Iterable[Sequence], **columns: str) -> DataFrame:
    """Create a DataFrame from tuples, with the schema given as `name="type"` keyword arguments."""
    return spark.createDataFrame(
        _make_arrow_table((dict(zip(columns, row)) for row in rows), columns)
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_partition_share(rows: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = [
        row["count"] for row in rows.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def add_parquet_file(data_dir: Path, table: str, rows: Iterable[Mapping]) -> str:
    """Append one Parquet file to a table in the data directory. Columns missing from a row are null."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _make_arrow_table(rows, schemas.TABLE_SCHEMAS[table]),
        table_dir / f"{len(list(table_dir.iterdir())):03d}.parquet",
    )
    return str(data_dir)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every table to the data directory and return its path. Unspecified tables are empty."""
    for table in schemas.TABLE_SCHEMAS:
        add_parquet_file(data_dir, table, tables.get(table, ()))
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def make_line_rows(files: Mapping[str, Iterable[str]]) -> list[dict]:
    """Build one row per raw text line, assigning `record_no` in input order."""
    lines = [(name, line) for name, content in files.items() for line in content]
    return [
        {"record_no": record_no, "file_name": name, "line": line}
        for record_no, (name, line) in enumerate(lines, 1)
    ]


def write_text_files(directory: Path, files: Mapping[str, Iterable[str]]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (directory / name).write_text("".join(f"{line}\n" for line in lines), "utf-8")
    return str(directory)


def read_output_lines(output_dir: str | Path) -> list[str]:
    """Read the lines of a job's part files in file name order."""
    text = "".join(
        path.read_bytes().decode() for path in sorted(Path(output_dir).glob("part-*"))
    )
    return text.split("\n")[:-1]


def _make_line(
    columns: schemas.Columns, delimiter: str, fields: Mapping[str, object]
) -> str:
    assert set(fields) <= set(columns)
    return delimiter.join(str(fields.get(name, 1)) for name in columns)


def make_sale_line(**fields: object) -> str:
    """Build a retail CSV line. Here and in the builders below, omitted fields with no explicit default are `1`."""
    return _make_line(schemas.SALE, ",", {"order_date": "1/2/23", **fields})


def make_customer_line(**fields: object) -> str:
    return _make_line(schemas.CUSTOMER, "|", fields) + "|"


def make_order_line(**fields: object) -> str:
    return _make_line(schemas.ORDER, "|", {"o_orderdate": "2023-01-02", **fields}) + "|"


def make_viewing_line(**fields: object) -> str:
    return _make_line(schemas.VIEWING, ",", {"start_date_id": "20240102", **fields})


def make_title_line(**fields: object) -> str:
    return _make_line(
        schemas.TITLE,
        ",",
        {"content_type": "Film", "added_date": "2023-01-02", **fields},
    )


def make_member_line(**fields: object) -> str:
    return _make_line(schemas.MEMBER, ",", fields)
