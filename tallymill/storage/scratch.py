"""Intermediate tables in the shared folder that the cluster names in `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallymill.session import is_local
from tallymill.storage.files import FileSystem, TemporaryFolder, join

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_scope_folders: ContextVar[list[TemporaryFolder]] = ContextVar("scratch_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors.

    It may be unset only in local mode, where executors run on the same machine. The session is not modified.
    """
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables that the current thread created inside the block.

    Use this for the steps of long-running jobs, where scratch tables would otherwise accumulate until Spark exits.
    """
    temp_dirs: list[TemporaryFolder] = []
    token = _scratch_scope_folders.set(temp_dirs)
    try:
        yield
    finally:
        _scratch_scope_folders.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.remove()


def _create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    temp_dir = FileSystem(spark).temporary_folder(get_shared_folder(spark), "tallymill")
    _scratch_scope_folders.get([]).append(temp_dir)
    return temp_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a path that does not exist yet and is cleaned up when Spark or the enclosing `scratch_scope` exits."""
    return join(_create_scratch_folder(spark).path, "work")


def _write(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to a scratch Parquet table and reading it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the table
    also provides accurate size statistics for join planning and supports column pruning.
    """
    return _write(rows, new_scratch_path(rows.sparkSession))


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a query finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `step`, then clean up its intermediate scratch tables and shuffle files."""
    path = new_scratch_path(spark)
    with scratch_scope(), _shuffle_cleanup_enabled(spark):
        return _write(step(), path)


class IterationState:
    """The state of an iterative job, stored in a scratch table that is replaced on each iteration."""

    def __init__(self) -> None:
        self._folder: TemporaryFolder | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows`, which may depend on the previous state, then delete the previous state."""
        temp_dir = _create_scratch_folder(rows.sparkSession)
        materialized_df = _write(rows, join(temp_dir.path, "work"))
        if self._folder:
            self._folder.remove()
        self._folder = temp_dir
        return materialized_df
