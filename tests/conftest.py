import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from cellnet.session import build_session

    scratch = tempfile.mkdtemp(prefix="cellnet-tests-")
    session = build_session(master="local[4]", shuffle_partitions=4, checkpoint_dir=os.path.join(scratch, "checkpoints"), driver_memory="8g")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    from compare import data_dir

    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    from compare import data_dir

    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    from compare import data_dir

    return data_dir("odd")
