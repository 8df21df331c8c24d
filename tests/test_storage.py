"""Tests that commits are atomic, rewrite only the affected files, and never delete stored data."""

from __future__ import annotations

import tempfile
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallymill.operators.aggregates import add_up
from tallymill.storage.scratch import (
    IterationState,
    materialize,
    materialize_step,
    scratch_scope,
    get_shared_folder,
)
from tallymill.storage.store import TableChange, Store
from tests.tables import make_df, collect_sorted_rows


def make_counts_df(spark, *rows):
    return make_df(spark, rows, key="string", n="bigint").coalesce(1)


def test_reader_has_snapshot_isolation(spark, tmp_path):
    writer = Store(spark, tmp_path)
    writer.commit(TableChange("t", make_counts_df(spark, ("a", 1))), marks={"step": 1})
    reader = Store(spark, tmp_path)
    writer.commit(
        writer.replace("t", make_counts_df(spark, ("b", 2))), marks={"step": 2}
    )

    assert (collect_sorted_rows(reader.read("t")), reader.marks) == (
        [("a", 1)],
        {"step": 1},
    )
    assert collect_sorted_rows(Store(spark, tmp_path).read("t")) == [("b", 2)]
    assert writer.obsolete_folders() == [
        f"{tmp_path}/{segment.path}" for segment in reader.segments("t")
    ]


def test_failed_write_aborts_entire_commit(spark, tmp_path):
    failing_df = spark.range(1).select(F.raise_error(F.lit("broken")).cast("int"))
    with pytest.raises(PySparkException):
        Store(spark, tmp_path).commit(
            TableChange("good", spark.range(3)),
            TableChange("bad", failing_df),
            marks={"done": True},
        )
    reopened = Store(spark, tmp_path)
    assert "good" not in reopened and not reopened.marks


def test_commit_from_stale_writer_is_rejected(spark, tmp_path):
    first = Store(spark, tmp_path)
    second = Store(spark, tmp_path)
    first.commit(marks={"by": "first"})
    with pytest.raises(FileExistsError):
        second.commit(marks={"by": "second"})


def test_merge_and_upsert_match_null_keys(either_spark, tmp_path):
    store = Store(either_spark, tmp_path)
    sum_by_key = partial(add_up, keys=["key"])
    for rows in ([("a", 1), ("a", 1), (None, 1)], [(None, 4), ("b", 1)]):
        store.commit(
            store.merge("t", make_counts_df(either_spark, *rows), ["key"], sum_by_key)
        )
    assert collect_sorted_rows(store.read("t")) == [(None, 5), ("a", 2), ("b", 1)]
    store.commit(
        store.upsert("t", make_counts_df(either_spark, (None, 0), ("c", 3)), ["key"])
    )
    assert collect_sorted_rows(store.read("t")) == [
        (None, 0),
        ("a", 2),
        ("b", 1),
        ("c", 3),
    ]


def test_merge_into_large_table_rewrites_only_affected_segments(large_spark, tmp_path):
    store = Store(large_spark, tmp_path)
    store.commit(TableChange("t", make_counts_df(large_spark, ("a", 1), ("b", 1))))
    store.commit(TableChange("t", make_counts_df(large_spark, ("c", 1))))
    touched, untouched = store.segments("t")
    store.commit(
        store.merge(
            "t",
            make_counts_df(large_spark, ("a", 1)),
            ["key"],
            partial(add_up, keys=["key"]),
        )
    )
    assert untouched in store.segments("t") and touched not in store.segments("t")
    assert collect_sorted_rows(store.read("t")) == [("a", 2), ("b", 1), ("c", 1)]


def test_append_compacts_small_files_within_partition(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallymill.storage.store.MAX_SMALL_SEGMENTS", 4)
    store = Store(spark, tmp_path)
    rows = [("a", 0), *(("b", n) for n in range(9))]
    for row in rows:
        store.commit(store.append("t", make_counts_df(spark, row), F.col("key")))
        assert (
            len(store.segments("t", ["a"])) == 1
            and len(store.segments("t", ["b"])) <= 4
        )
    assert collect_sorted_rows(store.read("t")) == rows


def test_partition_values_and_root_paths_allow_special_characters(spark, tmp_path):
    store = Store(spark, tmp_path / "a b [1]")
    store.commit(
        TableChange(
            "t",
            make_counts_df(spark, ("a/b=c", 1), ("x [y]: 5%", 2)),
            partition=F.col("key"),
        )
    )
    assert collect_sorted_rows(store.read("t", ["x [y]: 5%"])) == [("x [y]: 5%", 2)]
    assert store.read("t", ["other"]).isEmpty()


def test_manifest_size_is_independent_of_file_count(spark, tmp_path):
    manifest_sizes = []
    for num_files in (2, 60):
        store = Store(spark, tmp_path / f"{num_files:02d}")
        store.commit(TableChange("t", spark.range(600, numPartitions=num_files)))
        assert len(store.read("t").inputFiles()) == num_files
        manifest_sizes += [
            path.stat().st_size for path in Path(store.root, "_commits").glob("*.json")
        ]
    assert (
        manifest_sizes[1] - manifest_sizes[0] <= 2
    ), "only the digits of the size differ"


def test_partitioned_write_creates_one_file_per_small_partition(spark):
    store = Store(spark)
    store.commit(
        TableChange(
            "t",
            spark.range(600, numPartitions=20),
            partition=(F.col("id") % 3).cast("string"),
        )
    )
    assert len(store.read("t").inputFiles()) == 3


def test_merge_clusters_rows_so_an_update_rewrites_one_segment(large_spark):
    store = Store(large_spark)
    sum_by_id = partial(add_up, keys=["id"])
    snapshots = []
    for id_range in ((0, 1), (0, 1000), (500, 501)):
        store.commit(
            store.merge(
                "t",
                large_spark.range(*id_range).withColumn("n", F.lit(1)),
                ["id"],
                sum_by_id,
            )
        )
        snapshots.append(set(store.segments("t")))
    assert len(snapshots[1]) == 4 and len(snapshots[1] - snapshots[2]) == 1
    assert store.read("t").count() == 1000 and collect_sorted_rows(
        store.read("t").filter("n = 2"), "id"
    ) == [(0,), (500,)]


def test_steps_and_iterations_delete_intermediate_tables(spark):
    state, intermediate_dfs = IterationState(), []

    def step():
        intermediate_dfs.append(materialize(spark.range(3)))
        return intermediate_dfs[0]

    intermediate_dfs.append(state.replace(materialize_step(spark, step)))
    assert state.replace(intermediate_dfs[1]).count() == 3
    assert not any(
        Path(file.removeprefix("file:")).exists()
        for df in intermediate_dfs
        for file in df.inputFiles()
    )


def test_scratch_tables_are_written_to_shared_folder(spark):
    folder = Path(get_shared_folder(spark).removeprefix("file:"))
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        Path(file.removeprefix("file:")).is_relative_to(folder) for file in files
    )


def test_scratch_scope_deletes_only_tables_created_inside_it(spark):
    before_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_files = materialize(before_df).inputFiles()
    after_df = materialize(before_df)
    assert scoped_files and not any(
        Path(file.removeprefix("file:")).exists() for file in scoped_files
    )
    assert before_df.count() == after_df.count() == 3


def test_store_opens_at_latest_commit(spark, tmp_path):
    store = Store(spark, tmp_path / "a [1]")
    for step in range(12):
        store.commit(marks={"step": step})
    (tmp_path / "a [1]" / "_commits" / "_draft-unfinished").write_text("{")
    assert Store(spark, store.root).marks == {"step": 11}


def test_cluster_session_requires_checkpoint_dir():
    def make_cluster_session(conf):
        return SimpleNamespace(
            conf=conf, sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=str)
        )

    assert (
        get_shared_folder(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_cluster_session({}))


def test_local_session_falls_back_to_temp_dir_without_changing_conf():
    local_session = SimpleNamespace(
        conf={}, sparkContext=SimpleNamespace(master="local[2]", getCheckpointDir=str)
    )
    assert (
        get_shared_folder(local_session) == tempfile.gettempdir()
        and not local_session.conf
    )
