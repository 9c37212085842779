import os
from functools import cached_property, partial

import pytest

from stubatlas.jobs import JOBS
from stubatlas.session import build_session
from tests import odd_rows
from tests.brute_force import Answers
from tests.support import NO_BROADCASTS, in_parallel, load_tables, write_tables


class Dataset:
    def __init__(self, data_dir: str):
        self.folder = data_dir

    @cached_property
    def tables(self) -> dict[str, list]:
        return load_tables(self.folder)

    @cached_property
    def answers(self) -> Answers:
        return Answers(self.tables)


def load_dataset(scale_factor: str) -> Dataset:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return Dataset(os.path.join(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Days and hours are defined in UTC; a fractional-hour offset exposes reliance on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> Dataset:
    """Return a realistic dataset of a few thousand files."""
    return load_dataset("sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> Dataset:
    """Return a dataset with enough history to evaluate model quality."""
    return load_dataset("sf0.1")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> Dataset:
    """Return a dataset of hand-written edge cases."""
    return Dataset(write_tables(tmp_path_factory.mktemp("odd"), **odd_rows.TABLES))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Dataset:
    return Dataset(write_tables(tmp_path_factory.mktemp("empty")))


@pytest.fixture
def make_dataset(tmp_path_factory):
    return lambda **tables: Dataset(
        write_tables(tmp_path_factory.mktemp("data"), **tables)
    )


@pytest.fixture(scope="session")
def job_results(spark, request):
    """Compute one result per (tables, job) parameter pair across the selected tests that use this fixture.

    Broadcast joins are disabled for the sample dataset to simulate a large corpus, and left enabled for the others.
    """

    def run_job(dataset_name: str, job_name: str, data_dir: str, session):
        for key, value in NO_BROADCASTS.items() if dataset_name == "sample" else ():
            session.conf.set(key, value)
        return JOBS[job_name](session, data_dir)

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "job_results" in item.fixturenames
    ]
    keys = [(params["tables"], params["job"]) for params in selected_params]
    runners = {
        key: partial(run_job, *key, request.getfixturevalue(key[0]).folder)
        for key in keys
    }
    with in_parallel(spark, runners) as results:
        yield results
