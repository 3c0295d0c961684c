import os
import tempfile

import pytest

from tidemark.session import build_session, scratch_root


def data_root(scale: str) -> str:
    """Folder of one sample scale (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "tidemark-tests", shuffle_partitions=4)
    scratch_root(session)  # the configured checkpoint folder, or a fresh local one if unset
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root():
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def odd_root():
    return data_root("odd")


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="tidemark-test-")
