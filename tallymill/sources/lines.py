"""Read raw input as rows of `(record_no, file_name, line)`.

A *source* is one of the following: a folder of text files (or a single text file), a Parquet table of lines
whose path ends in `.parquet`, or a data folder that contains such a table under its standard name.

A file's name prefix determines its kind, as in `titles-03.csv`. For text files with other names, the
`spark.tallymill.fileKinds` setting takes `kind=prefix` pairs such as `titles=catalogue,viewings=plays_`. The
file `catalogue.csv` then gets the `file_name` `titles/catalogue.csv`. So does a file of that name in the
partition folder `routed_to=titles`, which lets every job read input that was routed by field count.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.errors import ReconciliationError
from tallymill.operators.joins import join_dimension
from tallymill.operators.ordering import with_running_total
from tallymill.sources.schemas import LINE, to_ddl
from tallymill.sources.tables import PARQUET_SUFFIX, table_path
from tallymill.storage.files import FileSystem, join, literal
from tallymill.storage.scratch import materialize

log = logging.getLogger(__name__)

FILE_KINDS_SETTING = "spark.tallymill.fileKinds"
ROUTE_COLUMN = "routed_to"

_CHECKSUM_TYPE = "decimal(38,0)"


def find_line_table(spark: SparkSession, source: str, table: str) -> str | None:
    """Resolve the source to a Parquet table path, or return None for a text source."""
    if str(source).rstrip("/").endswith(PARQUET_SUFFIX):
        return str(source)
    fs = FileSystem(spark)
    path = table_path(source, table)
    if fs.exists(path):
        return path
    if not fs.exists(source):
        raise FileNotFoundError(f"{source} does not exist")
    if fs.last_match(source, f"*{PARQUET_SUFFIX}"):
        raise FileNotFoundError(f"{source} holds Parquet data, but no table {table}")
    return None


def read_lines(
    spark: SparkSession,
    source: str,
    table: str,
    *,
    kind: str = "",
    numbered: bool = False,
) -> DataFrame:
    """Read the lines of a source, optionally filtered to one kind of file.

    Numbering the lines of text files takes an extra pass, so their `record_no` is null unless
    `numbered` is set. Parquet tables always include record numbers. Logs a warning if a folder has text
    files but none of the requested kind, since the empty output could be mistaken for a valid result.
    """
    if path := find_line_table(spark, source, table):
        lines_df = spark.read.schema(to_ddl(LINE)).parquet(path)
        return (
            lines_df.filter(F.col("file_name").startswith(kind)) if kind else lines_df
        )
    lines_df = as_lines(_read_text(spark, source, kind))
    return with_record_numbers(lines_df) if numbered else lines_df.drop("split")


def is_routed(spark: SparkSession, source: str) -> bool:
    """Return whether the source contains lines routed by field count into `routed_to` partitions."""
    return bool(FileSystem(spark).last_match(source, f"{ROUTE_COLUMN}=*"))


def _read_text(spark: SparkSession, source: str, kind: str) -> DataFrame:
    fs = FileSystem(spark)
    escaped_path = literal(str(source))
    if is_routed(spark, source):
        glob_pattern = f"{ROUTE_COLUMN}={kind}*"
        text_df = spark.read.text(escaped_path).filter(
            F.col(ROUTE_COLUMN).startswith(kind)
        )
    else:
        prefixes = [
            kind,
            *(
                prefix
                for prefix, file_kind in _get_file_kinds(spark).items()
                if file_kind == kind
            ),
        ]
        glob_pattern = (
            "{" + ",".join(f"{literal(prefix)}*" for prefix in prefixes) + "}"
        )
        text_df = spark.read.text(escaped_path, pathGlobFilter=glob_pattern)
    if (
        kind
        and not fs.last_match(source, glob_pattern)
        and fs.last_match(source, "[^_.]*")
    ):
        log.warning(
            "%s has no %s files. If they have other names, give their prefix in %s (--file-kinds),"
            " or tell the tables apart by field count with run_mixed_folder_jobs",
            source,
            kind,
            FILE_KINDS_SETTING,
        )
    return text_df


def read_feed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a feed's numbered lines from the text files in `<table>/`, falling back to `<table>.parquet`."""
    folder = join(data_dir, table)
    return read_lines(
        spark,
        folder if FileSystem(spark).exists(folder) else data_dir,
        table,
        numbered=True,
    )


class NewLines(NamedTuple):
    """Newly read numbered lines, and a `checksum` per `file_name` for detecting later changes."""

    lines: DataFrame
    checksums: DataFrame


def read_new_lines(
    spark: SparkSession, source: str, table: str, checkpoint_df: DataFrame | None
) -> NewLines:
    """Incrementally read unprocessed lines, given a `(file_name, last_record_no, checksum)` checkpoint of earlier reads.

    In a Parquet table of lines, a file may arrive in several parts, in order. Any other change to a processed file
    would lose or duplicate lines and raises an error. Processed files may be deleted.
    """
    if checkpoint_df is None:
        checkpoint_df = spark.read.schema(
            f"file_name string, last_record_no bigint, checksum {_CHECKSUM_TYPE}"
        ).parquet()
    aggregations = F.max("last_record_no").alias("last_seen"), F.sum("checksum").alias(
        "expected"
    )
    checkpoint_df = checkpoint_df.groupBy("file_name").agg(*aggregations)
    if find_line_table(spark, source, table):
        return _read_new_table_lines(read_lines(spark, source, table), checkpoint_df)
    return _read_new_text_lines(spark, source, checkpoint_df)


def _read_new_table_lines(lines_df: DataFrame, checkpoint_df: DataFrame) -> NewLines:
    """Read new lines from a table. The checksum covers only record numbers, to avoid reading the text of old lines."""
    checksum = F.sum(F.xxhash64("record_no").cast(_CHECKSUM_TYPE)).alias("checksum")
    if not checkpoint_df.isEmpty():
        joined_df = join_dimension(lines_df, checkpoint_df, "file_name", "left")
        is_processed = F.col("record_no") <= F.col("last_seen")
        _check_files_unchanged(
            joined_df.filter(is_processed)
            .groupBy("file_name", "expected")
            .agg(checksum)
        )
        lines_df = joined_df.filter(~is_processed | F.isnull("last_seen")).select(*LINE)
    return NewLines(lines_df, lines_df.groupBy("file_name").agg(checksum))


def _read_new_text_lines(
    spark: SparkSession, source: str, checkpoint_df: DataFrame
) -> NewLines:
    """Read lines from new text files, using the file size as the checksum.

    Files older than the oldest new file are not opened. Record numbers continue from the checkpoint.
    """
    listing_df = spark.read.format("binaryFile").load(literal(str(source)))
    files_df = listing_df.select(
        _file_name(listing_df),
        F.col("length").cast(_CHECKSUM_TYPE).alias("checksum"),
        "modificationTime",
    )
    joined_df = materialize(files_df.join(checkpoint_df, "file_name", "left"))
    _check_files_unchanged(joined_df)

    new_files_df = joined_df.filter(F.isnull("expected"))
    min_modified_at = F.timestamp_micros(
        F.lit(new_files_df.agg(F.unix_micros(F.min("modificationTime"))).first()[0])
    )
    recent_text_df = _read_text(spark, source, "").filter(
        F.col("_metadata.file_modification_time") >= min_modified_at
    )
    first_record_no = (checkpoint_df.agg(F.max("last_seen")).first()[0] or 0) + 1
    return NewLines(
        with_record_numbers(as_lines(recent_text_df), first_record_no, new_files_df),
        new_files_df.select("file_name", "checksum"),
    )


def _check_files_unchanged(files_df: DataFrame) -> None:
    if changed_file := files_df.filter(F.col("checksum") != F.col("expected")).first():
        raise ReconciliationError(
            f"{changed_file.file_name} has changed since it was loaded; new lines need a new file"
        )


def _file_name(df: DataFrame) -> Column:
    """Return each row's source file name, prefixed with `<kind>/` if the kind comes from routing or config."""
    # Spark returns URI-encoded names, where a plus sign is literal and must not be decoded as a space.
    name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    if ROUTE_COLUMN in df.columns:
        return F.concat_ws("/", ROUTE_COLUMN, name).alias("file_name")
    prefixed_names = [
        F.when(name.startswith(prefix), F.concat(F.lit(f"{kind}/"), name))
        for prefix, kind in _get_file_kinds(df.sparkSession).items()
    ]
    return F.coalesce(*prefixed_names, name).alias("file_name")


def as_lines(text_df: DataFrame) -> DataFrame:
    """Convert batch or streaming text reader output to unnumbered lines, tagged with their input `split`."""
    return text_df.select(
        F.lit(None).cast("bigint").alias("record_no"),
        _file_name(text_df),
        F.col("value").alias("line"),
        F.struct(
            _file_name(text_df), F.col("_metadata.file_block_start").alias("start")
        ).alias("split"),
    )


def _get_file_kinds(spark: SparkSession) -> dict[str, str]:
    """Return the configured mapping from file name prefix to file kind."""
    pairs = [
        pair.partition("=")
        for pair in spark.conf.get(FILE_KINDS_SETTING, "").split(",")
        if pair
    ]
    if not all(kind and prefix for kind, _, prefix in pairs):
        raise ValueError(
            f"{FILE_KINDS_SETTING} takes comma-separated pairs of the form kind=prefix"
        )
    return {prefix: kind for kind, _, prefix in pairs}


def with_record_numbers(
    lines_df: DataFrame,
    first_record_no: int = 1,
    included_files_df: DataFrame | None = None,
) -> DataFrame:
    """Number the unshuffled output of `as_lines` by file name and position in the file, without sorting the lines.

    A task reads each file split in order, so consecutive ids number the lines within a split. Only the splits
    are sorted, to compute each one's offset. If given, `included_files_df` lists the `file_name`s to keep.
    """
    indexed_df = materialize(
        lines_df.select(
            "file_name", "line", "split", F.monotonically_increasing_id().alias("id")
        )
    )
    splits_df = indexed_df.groupBy("split").agg(
        F.count("*").alias("lines"), F.max("id").alias("last_id")
    )
    if included_files_df is not None:
        splits_df = splits_df.join(
            included_files_df.select("file_name"),
            F.col("split.file_name") == F.col("file_name"),
            "left_semi",
        )
    offsets_df = with_running_total(splits_df, ["split"], "lines").select(
        "split",
        (F.col("running_total") - F.col("last_id") + (first_record_no - 1)).alias(
            "shift"
        ),
    )
    record_no = (F.col("id") + F.col("shift")).alias("record_no")
    return indexed_df.join(offsets_df, "split").select(record_no, "file_name", "line")
