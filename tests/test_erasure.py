"""Test that erasure removes cancelled members' IDs from all stored files but retains their viewings. All data is synthetic."""

from __future__ import annotations

import shutil
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tallymill.errors import IncompleteErasureError
from tallymill.plans.warehouse.erasure import (
    ERASURE,
    MEMBERS,
    PERSONAL_ID_COLUMNS,
    VIEWINGS,
    erase_cancelled_members,
)
from tallymill.sources.schemas import TABLE_SCHEMAS
from tallymill.storage.files import FileSystem
from tallymill.storage.store import Store
from tests.tables import add_parquet_file, collect_sorted_rows, write_tables

MEMBER_STATUSES = [
    (1, "active"),
    (1, " cancelled\t"),
    (2, "cancelled"),
    (2, None),
    (3, "Cancelled"),
    (None, "cancelled"),
]
VIEWING_MEMBER_PAIRS = [(10, 1), (10, 1), (11, 2), (12, 3), (13, None), (14, 99)]
EXPECTED_ERASURE_ROWS = [
    *[(10, None, None, None, True)] * 2,
    *((*pair, 7, 8, False) for pair in VIEWING_MEMBER_PAIRS[2:]),
]


@pytest.fixture
def data(tmp_path) -> str:
    members = [
        {"record_no": i, "member_id": member_id, "status": status}
        for i, (member_id, status) in enumerate(MEMBER_STATUSES)
    ]
    common_fields = {
        "device_id": 7,
        "location_id": 8,
        "loaded_at": datetime(2024, 5, 1),
    }
    viewings = [
        {"viewing_id": viewing_id, "member_id": member_id, **common_fields}
        for viewing_id, member_id in VIEWING_MEMBER_PAIRS
    ]
    return write_tables(tmp_path / "in", members=members, viewings=viewings)


def run_erasure(spark, data_dir: str, store_dir: Path) -> list[tuple]:
    return collect_sorted_rows(
        erase_cancelled_members(spark, data_dir, store_dir),
        "viewing_id",
        *PERSONAL_ID_COLUMNS,
        "erased",
    )


def read_stored_member_ids(store_dir: Path) -> set[int | None]:
    return {
        member_id
        for path in store_dir.rglob("*.parquet")
        for member_id in pq.read_table(path)["member_id"].to_pylist()
    }


def test_erases_only_members_whose_latest_status_is_cancelled(
    either_spark, data, tmp_path
):
    assert run_erasure(either_spark, data, tmp_path / "store") == EXPECTED_ERASURE_ROWS
    assert read_stored_member_ids(tmp_path / "store") == {2, 3, 99, None}
    store = Store(either_spark, tmp_path / "store")
    assert store.marks[ERASURE] == {
        "erased_members": 1,
        "deleted_rows": 2,
        "changed_viewings": 2,
    }
    assert collect_sorted_rows(store.read(MEMBERS), "record_no") == [
        (2,),
        (3,),
        (4,),
        (5,),
    ]
    assert store.read(MEMBERS).columns == list(TABLE_SCHEMAS[MEMBERS])
    assert store.read(VIEWINGS).columns == [*TABLE_SCHEMAS[VIEWINGS], "erased"]


def test_interrupted_run_leaks_no_erased_ids_and_retries_are_idempotent(
    spark, data, tmp_path, monkeypatch
):
    def fail_publish(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(FileSystem, "publish_text", fail_publish)
        run_erasure(spark, data, tmp_path / "store")
    assert read_stored_member_ids(tmp_path / "store") == {2, 3, 99, None}
    assert (
        run_erasure(spark, data, tmp_path / "store")
        == run_erasure(spark, data, tmp_path / "store")
        == EXPECTED_ERASURE_ROWS
    )


def test_erasure_after_new_cancellation_fails_until_previous_version_is_deleted(
    spark, data, tmp_path
):
    store_dir = tmp_path / "the store"
    run_erasure(spark, data, store_dir)
    add_parquet_file(
        Path(data), MEMBERS, [{"record_no": 9, "member_id": 3, "status": "cancelled"}]
    )
    with pytest.raises(IncompleteErasureError) as exc_info:
        run_erasure(spark, data, store_dir)
    assert len(exc_info.value.folders) == 2 and 3 in read_stored_member_ids(store_dir)

    for stale_dir in exc_info.value.folders:
        shutil.rmtree(store_dir / Path(urlparse(stale_dir).path).relative_to(store_dir))
    assert (12, None, None, None, True) in run_erasure(spark, data, store_dir)
    assert read_stored_member_ids(store_dir) == {2, 99, None}
