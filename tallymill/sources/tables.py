"""Read Parquet tables from a data directory, where each is stored as `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.schemas import TABLE_SCHEMAS, to_ddl
from tallymill.storage.files import join

PARQUET_SUFFIX = ".parquet"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return join(data_dir, name + PARQUET_SUFFIX)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. The table may be a single file or a directory of files."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        table_path(data_dir, name)
    )
