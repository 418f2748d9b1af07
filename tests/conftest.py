import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from chatsieve.session import build_session
from tests.support.awkward import generate_edge_case_tables, write_tables
from tests.support.model import ReferenceDataset
from tests.support.runs import JobResultCache


@pytest.fixture(scope="session")
def spark():
    """A session with cross joins disabled and a non-UTC time zone, which must not affect any result."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def folders(spark, tmp_path_factory):
    """Map each dataset kind to the directory containing its tables."""
    return {
        "stored": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="session")
def job_runs(request, spark, folders):
    """Start background jobs for all selected tests parametrized by `job` and `kind`."""
    executor = ThreadPoolExecutor(4)
    result_cache = JobResultCache(spark, executor)
    for item in request.session.items:
        params = item.callspec.params if hasattr(item, "callspec") else {}
        if {"job", "kind"} <= params.keys():
            result_cache.start(params["job"], folders[params["kind"]])
    yield result_cache
    executor.shutdown(cancel_futures=True)


@pytest.fixture
def result(job_runs, folders, job, kind):
    """The result of running `job` on the `kind` dataset."""
    return job_runs.start(job, folders[kind]).result()


_load_dataset = cache(ReferenceDataset)


@pytest.fixture
def data(folders, kind):
    """The tables of the `kind` dataset as Python values."""
    return _load_dataset(folders[kind])
