import os
import tempfile

import pytest

from shelfspark.session import local_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="shelfspark-tests-")
    session = local_session(cores=4, shuffle_partitions=4, checkpoint_dir=ckpt)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd():
    root = data_root()
    path = os.path.join(root, "odd")
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy of the tables")
    return path
