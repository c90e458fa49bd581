"""Shared fixtures: one local Spark session and the folder of test tables.

The test tables live under the folder named by ``TEST_DATA_DIR`` (holding
``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd``). The session gets a fresh
checkpoint folder of its own, since no cluster names one in a test.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from ledgercast.session import build_session
    work = tempfile.mkdtemp(prefix="ledgercast-test-")
    session = build_session("local[8]", extra={"spark.checkpoint.dir": work})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")
