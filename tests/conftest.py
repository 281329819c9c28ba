"""Session-wide Spark fixture for the test suite."""

from __future__ import annotations

import pytest

from helpers import local_spark


@pytest.fixture(scope="session")
def spark():
    session = local_spark()
    yield session
    session.stop()
