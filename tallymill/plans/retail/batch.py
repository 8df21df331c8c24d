"""Run several retail jobs as one restartable batch and reconcile their outputs.

A run directory contains one subdirectory per job, the rejected lines, and `manifest.json`. A job is complete
only once it has a completion marker in `_receipts`, which is published after its output has been written and
read back. Output without a marker is left in place, and the job is rerun into a new sibling directory.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Iterator, Sequence
from decimal import Decimal
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.concurrency import run_concurrently
from tallymill.errors import ReconciliationError
from tallymill.functions.measures import sum_or_zero
from tallymill.plans.retail.totals import (
    JOBS,
    REJECTS_FOLDER,
    RetailJob,
    read_for_jobs,
    write_rejects,
)
from tallymill.sinks.text import read_tsv_lines
from tallymill.sources.constants import create_literal_df
from tallymill.storage.files import FileSystem, join
from tallymill.storage.scratch import new_scratch_path

MANIFEST_FILE = "manifest.json"


class JobResult(NamedTuple):
    """A completed job's output subdirectory, row count and grand total (as an exact decimal string)."""

    job: str
    folder: str
    output_rows: int
    grand_total: str


class RetailRun:
    """A batch run backed by one directory, either new or resumed from an earlier attempt."""

    def __init__(self, spark: SparkSession, source: str, run_dir: str) -> None:
        self.spark = spark
        self.source = source
        self.folder = run_dir
        self._files = FileSystem(spark)

    def complete(self, jobs: Sequence[RetailJob]) -> list[JobResult]:
        """Run the jobs that have no completion marker, then reconcile all results and write the manifest."""
        pending_jobs = [
            job for job in jobs if not self._files.exists(self._receipt_path(job.name))
        ]
        if pending_jobs:
            sales, rejects = read_for_jobs(self.spark, self.source, pending_jobs)
            rejects_task = partial(
                write_rejects,
                rejects,
                join(self.folder, self._unused_name(REJECTS_FOLDER)),
            )
            run_concurrently(
                self.spark,
                [
                    rejects_task,
                    *(partial(self._run, job, sales) for job in pending_jobs),
                ],
            )
        results = self._receipts()
        _reconcile_sales_totals(results)
        self._write_manifest(results)
        return results

    def _run(self, job: RetailJob, sales: DataFrame) -> None:
        output_name = self._unused_name(job.name)
        job.write(sales, join(self.folder, output_name))
        measure = F.regexp_extract("line", r"-?[0-9.]+\z", 0).cast("decimal(38,4)")
        output_lines = read_tsv_lines(self.spark, join(self.folder, output_name))
        row_count, grand_total = output_lines.agg(
            F.count("*"), sum_or_zero(measure)
        ).first()
        result = JobResult(job.name, output_name, row_count, str(grand_total))
        self._files.publish_text(
            self._receipt_path(job.name), json.dumps(result._asdict())
        )

    def _receipt_path(self, job_name: str) -> str:
        return join(self.folder, "_receipts", f"{job_name}.json")

    def _receipts(self) -> list[JobResult]:
        paths = filter(self._files.exists, map(self._receipt_path, JOBS))
        return [JobResult(**json.loads(self._files.read_text(path))) for path in paths]

    def _write_manifest(self, results: Sequence[JobResult]) -> None:
        """Write the manifest idempotently. If jobs are added to the run later, write a new, numbered manifest."""
        manifest_json = json.dumps([result._asdict() for result in results], indent=2)
        for path in (
            join(self.folder, name) for name in _generate_attempt_names(MANIFEST_FILE)
        ):
            if not self._files.exists(path):
                self._files.publish_text(path, manifest_json)
            if self._files.read_text(path) == manifest_json:
                return

    def _unused_name(self, base_name: str) -> str:
        return next(
            name
            for name in _generate_attempt_names(base_name)
            if not self._files.exists(join(self.folder, name))
        )


def _generate_attempt_names(name: str) -> Iterator[str]:
    """Generate `name`, `name-2`, `name-3` and so on, inserting the suffix before any file extension."""
    stem, dot, extension = name.partition(".")
    return itertools.chain(
        [name], (f"{stem}-{attempt}{dot}{extension}" for attempt in itertools.count(2))
    )


def _reconcile_sales_totals(results: Sequence[JobResult]) -> None:
    totals = {
        r.job: Decimal(r.grand_total) for r in results if JOBS[r.job].measure == "sales"
    }
    if len(set(totals.values())) > 1:
        raise ReconciliationError(f"the sales totals differ: {totals}")


def run_retail_jobs(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    jobs: Sequence[str] = tuple(JOBS),
) -> DataFrame:
    """Run the named retail jobs and return each job's output row count and grand total.

    The input is parsed once for all jobs. If `target` holds an interrupted run, only the incomplete jobs
    are run. If `target` is omitted, output is written to a scratch directory.
    """
    unknown_jobs = [name for name in jobs if name not in JOBS]
    if unknown_jobs:
        raise ValueError(
            f"unknown retail jobs {unknown_jobs}; choose from {list(JOBS)}"
        )
    run = RetailRun(spark, source, target or new_scratch_path(spark))
    results = run.complete([job for name, job in JOBS.items() if name in jobs])
    rows = [
        (r.job, r.output_rows, float(r.grand_total)) for r in results if r.job in jobs
    ]
    return create_literal_df(
        spark, rows, "job string, output_rows bigint, grand_total double"
    )
