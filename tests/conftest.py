import os
from pathlib import Path

import pytest

from tests.awkward import write_edge_case_tables
from tests.builders import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(tmp_path_factory.mktemp("spark"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Root directory of the test tables, with one subdirectory per scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(data_dir) -> str:
    """Path to the 10,000-review dataset, which is large enough to test sampling and model quality."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(data_dir, tmp_path_factory) -> str:
    """Path to the smallest dataset with edge-case rows added, shuffled and split across several files."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir / "sf0.001", output_dir)
    return str(output_dir)
