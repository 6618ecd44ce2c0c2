"""Shared fixtures: one local Spark session and the feed tables."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from feedflat.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="feedflat-tests-")
    session = build_session(
        master="local[*]",
        shuffle_partitions=8,
        checkpoint_dir=os.path.join(work, "checkpoints"),
        extra={"spark.driver.memory": "6g", "spark.sql.warehouse.dir": os.path.join(work, "warehouse")},
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def work_dir():
    return tempfile.mkdtemp(prefix="feedflat-run-")


def load_rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables_dir(request):
    root = data_root()
    path = os.path.join(root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path
