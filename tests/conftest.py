import os
import uuid
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from hiremarts.plain_sql import load_job_sql
from hiremarts.session import build_session, session_settings
from hiremarts.sinks import ParquetWarehouse
from tests.compare import assert_matches_sql
from tests.messy_tables import write_messy_tables

# Disable auto-broadcast so that hot keys are salted and split, and use a time zone where DST skips midnight.
ADVERSARIAL_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.session.timeZone": "America/Santiago",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path_factory.mktemp("derby") / "derby.log")
    )
    return session


@pytest.fixture(scope="session")
def sample_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample folders, such as sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory) -> str:
    return write_messy_tables(tmp_path_factory.mktemp("messy"), seed=1)


@pytest.fixture(params=["sample_folder", "messy_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> ParquetWarehouse:
    return ParquetWarehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def unfriendly_session(spark):
    with session_settings(spark, ADVERSARIAL_SETTINGS):
        yield spark


@pytest.fixture(scope="module", params=["sample_folder", "messy_folder"])
def sql_comparisons(request, spark) -> dict[Callable, Future]:
    """Compare each selected test's ``job`` with its reference SQL and return the futures, keyed by job.

    Messy tables use ``ADVERSARIAL_SETTINGS``. Jobs run concurrently because query planning dominates on small tables.
    """
    folder = request.getfixturevalue(request.param)
    tests = (test for test in request.session.items if test.module is request.module)
    jobs = dict.fromkeys(
        test.callspec.params["job"]
        for test in tests
        if request.fixturename in test.fixturenames
    )

    def assert_job_matches_sql(job: Callable) -> None:
        assert_matches_sql(job(spark, folder), folder, load_job_sql(job))

    settings = ADVERSARIAL_SETTINGS if request.param == "messy_folder" else {}
    with session_settings(spark, settings), ThreadPoolExecutor(6) as pool:
        return {job: pool.submit(assert_job_matches_sql, job) for job in jobs}
