from __future__ import annotations

import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))
sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def spark():
    from chatpulse.session import local_session

    session = local_session(8, shuffle_partitions=8, checkpoint_dir=tempfile.mkdtemp(prefix="chatpulse-test-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
