"""Shared fixtures: one local session per test run, with its own checkpoint folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from ledgerlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        "local[8]",
        "ledgerlens-tests",
        spark__sql__shuffle__partitions="8",
        spark__checkpoint__dir=f"{scratch}/checkpoints",
        spark__ui__showConsoleProgress="false",
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_folder(data_root: str) -> str:
    return f"{data_root.rstrip('/')}/sf0.001"
