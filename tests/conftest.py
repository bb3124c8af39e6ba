"""Shared fixture: one local Spark session for all tests."""

import pytest

from compare import make_session


@pytest.fixture(scope="session")
def spark():
    session = make_session()
    yield session
    session.stop()
