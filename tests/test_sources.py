"""Tests for reading folders of text files and parsing lines into records."""

from __future__ import annotations

import csv
import gzip
import itertools

import pytest
from pyspark.sql import functions as F

from tallymill.functions.parsing import trim
from tallymill.sources import layouts, schemas
from tallymill.sources.dialects import (
    PipeDelimitedDialect,
    UnquotedCsvDialect,
    QuotedCsvDialect,
)
from tallymill.sources.lines import FILE_KINDS_SETTING, read_lines
from tallymill.sources.records import is_header, parse_records, rejects
from tests.tables import (
    make_customer_line,
    make_df,
    make_order_line,
    collect_sorted_rows,
    make_sale_line,
    create_session,
    write_text_files,
    make_viewing_line,
)


def make_lines_df(spark, file_name, *lines):
    return make_df(
        spark,
        [(record_no, file_name, line) for record_no, line in enumerate(lines, 1)],
        **schemas.LINE,
    )


def test_text_lines_are_numbered_across_files_and_splits(spark, tmp_path):
    files = {
        "b [1]+%20 é.txt": [f"b{i}" for i in range(300)],
        "a.txt": ["", "a", " "] * 150,
        "empty.txt": [],
    }
    folder = write_text_files(tmp_path, files | {"_SUCCESS": ["ignored"]})
    (tmp_path / "c.txt.gz").write_bytes(gzip.compress(b"c\r\n" * 500))
    small_split_session = create_session(
        spark, {"spark.sql.files.maxPartitionBytes": "200"}
    )

    expected = [
        (name, line)
        for name, lines in sorted((files | {"c.txt.gz": ["c"] * 500}).items())
        for line in lines
    ]
    lines_df = read_lines(small_split_session, folder, "corpus_lines", numbered=True)
    assert collect_sorted_rows(lines_df) == [
        (record_no, *line) for record_no, line in enumerate(expected, 1)
    ]


def test_kind_filter_reads_only_matching_files(spark, tmp_path):
    folder = write_text_files(
        tmp_path, {"titles-1.csv": ["t"], "viewings-1.csv": ["v"]}
    )
    titles_df = read_lines(spark, folder, "viewing_csv_lines", kind="titles")
    assert (
        collect_sorted_rows(titles_df, "line") == [("t",)]
        and len(titles_df.inputFiles()) == 1
    )
    assert read_lines(
        spark, folder, "viewing_csv_lines", kind="members", numbered=True
    ).isEmpty()


def test_file_kinds_setting_maps_custom_file_prefixes(spark, tmp_path):
    folder = write_text_files(
        tmp_path, {"catalogue.csv": ["c"], "plays.csv": ["p"], "titles-2.csv": ["t"]}
    )
    session = create_session(spark, {FILE_KINDS_SETTING: "titles=cata,viewings=plays"})
    titles_df = read_lines(
        session, folder, "viewing_csv_lines", kind="titles", numbered=True
    )
    assert collect_sorted_rows(titles_df) == [
        (1, "titles-2.csv", "t"),
        (2, "titles/catalogue.csv", "c"),
    ]


def test_read_lines_accepts_single_text_file(spark, tmp_path):
    write_text_files(tmp_path, {"a.txt": ["a"], "b.txt": ["b"]})
    assert collect_sorted_rows(
        read_lines(spark, tmp_path / "b.txt", "corpus_lines", numbered=True)
    ) == [(1, "b.txt", "b")]


def test_read_lines_accepts_parquet_table_path(spark, odd_data):
    lines_df = read_lines(spark, f"{odd_data}/corpus_lines.parquet", "corpus_lines")
    assert collect_sorted_rows(lines_df) == collect_sorted_rows(
        read_lines(spark, odd_data, "corpus_lines")
    )


def test_missing_table_or_folder_raises_instead_of_reading_as_text(
    spark, odd_data, tmp_path
):
    for source in (odd_data, tmp_path / "missing"):
        with pytest.raises(FileNotFoundError):
            read_lines(spark, source, "other_lines")


def test_quoted_csv_dialect_matches_strict_csv_reader_on_all_short_lines(spark):
    def parse_strict_csv(line):
        try:
            return next(csv.reader([line], strict=True))
        except csv.Error:
            return None

    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in itertools.product('a ,"', repeat=length)
    ]
    dialect = QuotedCsvDialect()
    split_df = make_df(spark, zip(lines), line="string").withColumn(
        "raw", dialect.split(F.col("line"))
    )
    fields = F.transform("raw", lambda _, index: dialect.field(F.col("raw"), index))
    assert dict(split_df.select("line", fields).collect()) == {
        line: parse_strict_csv(line) for line in lines
    }


def test_long_quoted_field_is_not_truncated(spark):
    lines_df = make_lines_df(
        spark, "a.csv", make_sale_line(product_name='"' + 'a"",' * 50_000 + '"')
    )
    assert (
        parse_records(lines_df, layouts.SALES, product_name=trim).first().product_name
        == 'a",' * 50_000
    )


@pytest.mark.parametrize(
    ("dialect", "counts"),
    [
        (UnquotedCsvDialect(), {"a,,b,,": 3, "a, ,": 2, ",,,": 0, '"a,b"': 2}),
        (
            PipeDelimitedDialect(),
            {"a|b|": 2, "a|b| ": 2, "a| | ||": 2, "|||": 0, " |": 0},
        ),
    ],
)
def test_field_counts_ignore_trailing_empty_fields(spark, dialect, counts):
    lines_df = make_df(spark, zip(counts), line="string")
    assert (
        dict(lines_df.select("line", dialect.count_fields(F.col("line"))).collect())
        == counts
    )


def test_order_with_empty_comment_is_not_parsed_as_customer(spark):
    with_comment = make_order_line(o_comment="x")
    no_comment = make_order_line(o_comment="")
    lines_df = make_lines_df(
        spark,
        "orders.tbl",
        with_comment,
        with_comment[:-1],
        no_comment,
        no_comment[:-1],
        with_comment + "y",
        make_customer_line()[:-1],
    )
    assert collect_sorted_rows(
        parse_records(lines_df, layouts.ORDERS, o_comment=trim),
        "record_no",
        "o_comment",
    ) == [
        (1, "x"),
        (2, "x"),
        (3, ""),
        (4, ""),
    ]
    assert parse_records(lines_df, layouts.CUSTOMERS).isEmpty()


def test_rejected_lines_include_reason(spark):
    retail_df = make_lines_df(
        spark,
        "a.csv",
        "Row ID,x",
        " ",
        make_sale_line(),
        make_sale_line(city='"x'),
        make_sale_line(city="a,b"),
    )
    assert collect_sorted_rows(
        rejects(retail_df, layouts.RETAIL_FEED), "record_no", "reason"
    ) == [
        (4, "broken quotes"),
        (5, "wrong number of fields"),
    ]
    unknown_kind_df = make_lines_df(spark, "notes.csv", make_viewing_line())
    assert collect_sorted_rows(
        rejects(unknown_kind_df, layouts.VIEWING_FEED), "reason"
    ) == [("unknown kind of file",)]


def test_is_header_matches_prefix_or_substring(spark):
    lines_df = make_lines_df(spark, "a", "id_a,b", "x,id_title", "x,id_other")
    assert collect_sorted_rows(
        lines_df.filter(is_header(["id_"], ["id_title"])), "record_no"
    ) == [(1,), (2,)]
