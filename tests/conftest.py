"""Shared Spark session and test-data folders.

``TEST_DATA_DIR`` names the folder holding sf0.001, sf0.01, sf0.1 and odd;
it has no default.
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest

from linktherm.session import local_session


# Collected timestamps are naive datetimes in the process's zone: make that UTC.
os.environ["TZ"] = "UTC"
time.tzset()


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    s = local_session(os.path.join(scratch, "checkpoints"), cores=8, shuffle_partitions=8)
    s.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def tiny() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")
