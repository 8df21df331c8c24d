"""Spark session setup for the CLI. The library itself works with any session."""

from __future__ import annotations

import os
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

from tallymill.settings import SHUFFLE_PARTITIONS

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site adds milliseconds to every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Data is several times larger in memory than on disk. Part file names only sort correctly below 100,000 partitions.
_INPUT_BYTES_PER_PARTITION = 128 * 1024 * 1024
_MAX_PARTITIONS = 99_999


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Master and memory settings are left to `spark-submit`."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return builder.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package to the workers' `PYTHONPATH` in local mode, so imports work from any directory.

    On a cluster, install the package or ship it with `--py-files`.
    """
    environment = spark.sparkContext.environment
    package_root = str(Path(__file__).resolve().parents[1])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if is_local(spark) and package_root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, package_root])


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set the number of shuffle partitions from the input size, unless it is already configured.

    Too many do little harm, since adaptive query execution coalesces small ones; too few make every task spill.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS.key, None) is None:
        estimated_partitions = min(
            input_bytes // _INPUT_BYTES_PER_PARTITION, _MAX_PARTITIONS
        )
        spark.conf.set(
            SHUFFLE_PARTITIONS.key,
            max(estimated_partitions, 2 * spark.sparkContext.defaultParallelism),
        )
