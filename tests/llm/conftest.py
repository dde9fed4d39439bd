"""Sample corpus fixtures for the operator tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path of the sample dataset with enough labels to evaluate a classifier."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))
