import os

import pytest

from tickvault.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app_name="tickvault-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets (and the odd set)."""
    return os.environ["TEST_DATA_DIR"]


def rows_of(df, order=None):
    if order:
        df = df.orderBy(*order)
    return [r.asDict() for r in df.collect()]
