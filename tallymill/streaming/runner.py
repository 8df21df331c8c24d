"""Read incoming files as a stream and commit each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallymill.session import is_local
from tallymill.settings import SHUFFLE_PARTITIONS
from tallymill.sources.lines import as_lines, find_line_table, with_record_numbers
from tallymill.sources.schemas import TABLE_SCHEMAS, to_ddl
from tallymill.sources.tables import table_path
from tallymill.storage.files import FileSystem, join, literal
from tallymill.storage.scratch import scratch_scope
from tallymill.storage.store import TableChange, Store

# Key in `Store.marks` for the ID of the last committed batch.
LAST_BATCH_KEY = "last_batch"
# Key in `Store.marks` for the count of text file lines assigned a record number so far.
LINES_NUMBERED_KEY = "lines_numbered"

_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024
# By default, Spark ignores files more than a week older than the newest file it has seen.
_UNLIMITED_FILE_AGE = "36500d"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size for a stream.

    If `every` is unset, the job processes all available data and returns. With an interval such as `1 minute`,
    it polls for new files until stopped. If `files_per_batch` is unset, a backlog is processed in
    batches whose size limit scales with the number of cores.
    """

    every: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = Pace()


class StreamJob:
    """A streaming query and its target store, which also holds the query's checkpoint."""

    def __init__(self, spark: SparkSession, store_path: str | None, pace: Pace) -> None:
        self.spark, self.pace = spark, pace
        self.store = Store(spark, store_path)
        self._batch_marks: dict[str, int] = {}

    def read_table(self, data_dir: str, name: str) -> DataFrame:
        """Read a table from the data directory as a Parquet file stream."""
        return self._read_parquet(table_path(data_dir, name), name)

    def read_lines(self, source: str, table: str) -> DataFrame:
        """Read a source as a stream of lines. For text files, `record_no` is null until `numbered` assigns it."""
        path = find_line_table(self.spark, source, table)
        return (
            self._read_parquet(path, table)
            if path
            else as_lines(self._reader().text(self._watched(source)))
        )

    def numbered(self, lines_df: DataFrame) -> DataFrame:
        """Return a `read_lines` batch with record numbers. For text files, numbering continues from earlier batches."""
        if "split" not in lines_df.columns:
            return lines_df
        offset = self.store.marks.get(LINES_NUMBERED_KEY, 0)
        lines_df = with_record_numbers(lines_df, offset + 1)
        self._batch_marks[LINES_NUMBERED_KEY] = offset + lines_df.count()
        return lines_df

    def run(
        self,
        stream_df: DataFrame,
        compute_changes: Callable[[DataFrame], Sequence[TableChange]],
        output_mode: str = "append",
    ) -> None:
        """Run the stream, committing each micro-batch's changes atomically with its batch ID.

        Spark replays a batch if the query stopped before checkpointing it as complete. The stored batch ID shows
        whether it was already committed, which makes writes idempotent: no batch is lost or applied twice.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id <= self.store.marks.get(LAST_BATCH_KEY, -1):
                # Already committed, but Spark's state store only advances if the batch is evaluated.
                batch_df.write.format("noop").mode("append").save()
            else:
                with scratch_scope():
                    self.store.commit(
                        *compute_changes(batch_df),
                        marks={**self._batch_marks, LAST_BATCH_KEY: batch_id},
                    )

        checkpoint_path = join(self.store.root, "_checkpoint")
        if LAST_BATCH_KEY in self.store.marks and not FileSystem(self.spark).exists(
            checkpoint_path
        ):
            raise RuntimeError(
                f"{self.store.root} has lost its stream checkpoint; start a new store"
            )
        trigger = (
            {"processingTime": self.pace.every}
            if self.pace.every
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        with _apply_default_settings(self.spark, _get_state_store_settings(self.spark)):
            query = writer.start(checkpointLocation=checkpoint_path)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if LAST_BATCH_KEY not in self.store.marks:
            # No files have arrived yet. Commit an empty batch so that the tables exist and can be read.
            empty_df = self.spark.read.schema(stream_df.schema).parquet()
            self.store.commit(*compute_changes(empty_df), marks={LAST_BATCH_KEY: -1})

    def _reader(self) -> DataStreamReader:
        reader = self.spark.readStream.option("maxFileAge", _UNLIMITED_FILE_AGE)
        if self.pace.files_per_batch:
            return reader.option("maxFilesPerTrigger", self.pace.files_per_batch)
        return reader.option(
            "maxBytesPerTrigger",
            self.spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE,
        )

    def _read_parquet(self, path: str, table: str) -> DataFrame:
        return (
            self._reader()
            .schema(to_ddl(TABLE_SCHEMAS[table]))
            .parquet(self._watched(path))
        )

    def _watched(self, path: str) -> str:
        """Return the escaped source path. File streams need a directory or glob, so a single file becomes a glob."""
        fs = FileSystem(self.spark)
        pattern = literal(str(path))
        if not fs.exists(path):
            raise FileNotFoundError(f"{path} does not exist")
        parent, separator, name = pattern.rpartition("/")
        return pattern if fs.is_folder(path) else f"{parent}{separator}{{{name}}}"


def _get_state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that keep streaming state off-heap in RocksDB, with one partition per core.

    The partition count is fixed by a stream's first batch. A cluster may still be scaling up at that point, so
    it uses at least Spark's default partition count.
    """
    num_cores = spark.sparkContext.defaultParallelism
    return {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        SHUFFLE_PARTITIONS.key: str(
            num_cores if is_local(spark) else max(num_cores, SHUFFLE_PARTITIONS.default)
        ),
    }


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are unset in the session. A streaming query copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
