"""Shared session for the tests: local, eight shuffle partitions, own scratch folder."""

from __future__ import annotations

import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))
sys.path.insert(0, str(Path(__file__).resolve().parent.parent))

from salarium.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="salarium-tests-", dir="/tmp")
    session = build_session(
        master="local[*]", shuffle_partitions=8, conf={"spark.checkpoint.dir": scratch}
    )
    session.sparkContext.setCheckpointDir(scratch)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="salarium-scratch-", dir="/tmp")
