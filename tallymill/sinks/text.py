"""Write results as UTF-8 text. The output path must not exist: these writers never overwrite."""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions import ColumnOrName
from tallymill.functions.formatting import format_label
from tallymill.storage.files import join, literal


def build_run_path(output_dir: str, job_name: str, run_id: str | None = None) -> str:
    """Return `<output_dir>/<job_name>-<run_id>`. The default id is epoch time plus a random suffix to avoid collisions."""
    if run_id is None:
        run_id = f"{int(time.time())}-{uuid.uuid4().hex[:6]}"
    if not re.fullmatch(r"[\w.-]+", run_id):
        raise ValueError(
            f"a run id takes only letters, digits, '_', '.' and '-', not {run_id!r}"
        )
    return join(output_dir, f"{job_name}-{run_id}")


def read_tsv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder written by `write_tsv` into a single `line` column."""
    return spark.read.text(join(literal(str(path)), "part-*"), lineSep="\n").toDF(
        "line"
    )


def write_tsv(df: DataFrame, path: str, *columns: ColumnOrName) -> None:
    """Write the given columns (all by default) as tab-separated lines, with nulls as empty strings.

    Values are not quoted or escaped. Each task writes its own part file; if the DataFrame is sorted,
    reading the files in name order preserves that order.
    """
    line = format_label("\t", *(columns or map(F.col, df.columns)))
    df.select(line).write.mode("errorifexists").text(str(path))
