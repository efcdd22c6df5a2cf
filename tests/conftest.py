import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from counterpane.session import build_session

    s = build_session("local[4]", 4, app="counterpane-tests", driver_memory="8g")
    s.sparkContext.setLogLevel("ERROR")
    if s.sparkContext.getCheckpointDir() is None:
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield s


@pytest.fixture(scope="session")
def data_root():
    root = os.environ["TEST_DATA_DIR"]
    return root


def rows_as_dicts(df, order=None):
    out = [r.asDict() for r in df.collect()]
    if order:
        out.sort(key=lambda d: tuple(d[k] for k in order))
    return out
