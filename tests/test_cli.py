"""Test CLI options, run directories and exit codes."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallymill import catalog
from tallymill.cli import build_parser, main
from tallymill.session import tune_shuffle_partitions
from tallymill.sources.lines import FILE_KINDS_SETTING
from tallymill.storage.store import Store
from tests.tables import (
    make_customer_line,
    make_order_line,
    make_sale_line,
    write_text_files,
    make_title_line,
    make_viewing_line,
    read_output_lines,
)

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def paths(tmp_path):
    input_dir = write_text_files(
        tmp_path / "in", {"a.txt": ["b a b"], "b.txt": [make_sale_line()]}
    )
    return ["--input", input_dir, "--output", str(tmp_path / "out")]


def test_each_run_writes_to_a_new_directory(paths, capsys):
    assert [main(["run", "top_k_words", *paths, "--k", "1"]) for _ in range(2)] == [
        0,
        0,
    ]
    first_dir, second_dir = capsys.readouterr().out.split()
    assert first_dir != second_dir and read_output_lines(
        first_dir
    ) == read_output_lines(second_dir) == ["b\t2"]


def test_failed_job_exits_with_code_one(paths):
    assert [
        main(["run", "word_count", *paths, "--run-id", "same"]) for _ in range(2)
    ] == [0, 1]
    assert main(["run", "word_count", *paths, "--run-id", "../elsewhere"]) == 1
    assert main(["run", "run_retail_jobs", *paths, "--jobs", "typo"]) == 1
    assert (
        main(
            [
                "run",
                "cost_per_viewing_hour",
                "--input",
                paths[1] + "-missing",
                *paths[2:],
            ]
        )
        == 1
    )


def test_retail_jobs_can_be_rerun_with_same_run_id(paths):
    command = [
        "run",
        "run_retail_jobs",
        *paths,
        "--run-id",
        "7",
        "--jobs",
        "order_stats",
        "profit_by_customer",
    ]
    assert [main(command), main(command)] == [0, 0]
    output_names = {
        path.name for path in Path(paths[3], "run_retail_jobs-7").glob("[a-z]*")
    }
    assert output_names == {"order_stats", "profit_by_customer", "manifest.json"}


@pytest.mark.parametrize(
    "arguments", [["run", "top_k_words", "--k", "2.5"], ["run", "no_such_job"]]
)
def test_usage_error_exits_with_code_two(paths, arguments):
    with pytest.raises(SystemExit, match="2"):
        main([*arguments, *paths])


def test_streaming_job_respects_files_per_batch_option(spark, paths):
    assert main(["run", "stream_word_count", *paths, "--files-per-batch", "1"]) == 0
    assert Store(spark, paths[3]).marks == {"last_batch": 1}


def test_store_command_describes_store_and_exports_tables(paths, capsys, tmp_path):
    assert main(["run", "load_retail_files", *paths]) == 0
    capsys.readouterr()
    assert main(["store", paths[3]]) == 0
    assert set(json.loads(capsys.readouterr().out)["table_bytes"]) == {
        "sales",
        "quarantine",
        "loaded_files",
    }
    assert (
        main(
            [
                "store",
                paths[3],
                "quarantine",
                "--output",
                str(tmp_path / "saved"),
                "--format",
                "tsv",
            ]
        )
        == 0
    )
    assert read_output_lines(capsys.readouterr().out.strip()) == [
        "a.txt\t1\twrong number of fields\tb a b"
    ]


def test_file_kinds_option_loads_custom_file_names_idempotently(
    spark, tmp_path, request
):
    request.addfinalizer(lambda: spark.conf.unset(FILE_KINDS_SETTING))
    input_dir = write_text_files(tmp_path / "in", {"plays.csv": [make_viewing_line()]})
    command = [
        "run",
        "load_viewing_files",
        "--input",
        input_dir,
        "--output",
        str(tmp_path / "store"),
    ]
    assert [main([*command, "--file-kinds", "viewings=plays"]) for _ in range(2)] == [
        0,
        0,
    ]
    assert Store(spark, tmp_path / "store").read("viewings").count() == 1


def test_arbitrarily_named_files_are_reported_and_can_be_routed_to_jobs(
    tmp_path, capsys, caplog
):
    def run_job(job, input_dir):
        exit_code = main(
            ["run", job, "--input", input_dir, "--output", str(tmp_path / "out")]
        )
        return exit_code, capsys.readouterr().out.strip()

    files = {
        "catalogue.csv": [
            make_title_line(title_name=f"Version {i}") for i in range(300)
        ],
        "plays.csv": [make_viewing_line(watch_seconds=1800)],
        "shop.tbl": [
            make_order_line(o_comment="quickly"),
            make_customer_line(c_name="Ada"),
        ],
    }
    input_dir = write_text_files(tmp_path / "in", files)
    assert (
        read_output_lines(run_job("top_titles_by_hours", input_dir)[1]) == []
        and "has no viewings files" in caplog.text
    )

    routed_dir = run_job("route_by_field_count", input_dir)[1]
    mixed_run_dirs = [
        run_job("run_mixed_folder_jobs", directory)[1]
        for directory in (input_dir, routed_dir)
    ]
    expected = {
        "top_titles_by_hours": "1\t1\tVersion 299\t0.5",
        "customer_order_comments": "Ada\tquickly",
    }
    for job, line in expected.items():
        for output_dir in (
            run_job(job, routed_dir)[1],
            *(f"{run_dir}/{job}" for run_dir in mixed_run_dirs),
        ):
            assert read_output_lines(output_dir) == [line]


def test_rejected_lines_include_source_and_reason(paths, capsys):
    assert main(["run", "order_stats", *paths]) == 0
    assert read_output_lines(f"{capsys.readouterr().out.strip()}/_rejected") == [
        "a.txt\t1\twrong number of fields\tb a b"
    ]


def test_query_command_prints_or_writes_result(paths, capsys):
    options = ["--min-length", "1", "--min-count", "2"]
    assert main(["query", "word_count", *paths[:2], *options]) == 0
    assert "|   b|    2|" in capsys.readouterr().out
    assert main(["query", "word_count", *paths, *options]) == 0
    assert pq.read_table(capsys.readouterr().out.strip()).to_pylist() == [
        {"word": "b", "count": 2}
    ]


@pytest.mark.parametrize(
    ("name", "options", "parsed"),
    [
        ("top_titles_by_hours", ["--n", "all"], {"n": None}),
        ("completion_rate_by_genre_country", ["--no-per-pair"], {"per_pair": False}),
        (
            "route_by_field_count",
            ["--routes", '{"x": {"3": "y"}}'],
            {"routes": {"x": {"3": "y"}}},
        ),
    ],
)
def test_options_are_parsed_using_keyword_argument_types(name, options, parsed):
    assert (
        parsed.items()
        <= vars(
            build_parser().parse_args(["query", name, "--input", "x", *options])
        ).items()
    )


def test_shuffle_partitions_scale_with_input_size_unless_configured(spark):
    session = spark.newSession()
    conf_key = "spark.sql.shuffle.partitions"
    tune_shuffle_partitions(session, 2**40)
    assert session.conf.get(conf_key) == spark.conf.get(conf_key)
    for input_bytes, expected_partitions in (
        (0, 2 * spark.sparkContext.defaultParallelism),
        (2**40, 8192),
        (2**50, 99_999),
    ):
        session.conf.unset(conf_key)
        tune_shuffle_partitions(session, input_bytes)
        assert int(session.conf.get(conf_key)) == expected_partitions


def test_all_catalog_entries_are_documented():
    repo_root = Path(__file__).parents[1]
    docs_text = (repo_root / "docs" / "results.md").read_text("utf-8")
    names = catalog.FILE_JOBS | catalog.STORE_JOBS | catalog.QUERIES | catalog.VIEWS
    assert [name for name in names if f"`{name}`" not in docs_text] == []
