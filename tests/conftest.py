"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding the sf0.001, sf0.01, sf0.1 and odd table sets comes from
the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os

import pytest

from leadloom.session import build_session, checkpoint_root, set_checkpoint_root


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[*]", shuffle_partitions=8)
    if not checkpoint_root(session, required=False):
        set_checkpoint_root(session, str(tmp_path_factory.mktemp("checkpoints")))
    yield session
