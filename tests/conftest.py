import os

import pytest

from gistmill.session import build_session
from tests.odd_rows import make_edge_case_tables, write_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Keep the working directory off the workers' sys.path: they must run without this package.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        # Saves 0.1 s on each of the many small Python tasks.
        "spark.python.unix.domain.socket.enabled": "true",
        # Use a large UTC offset to catch code that depends on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    # Allow two attempts per task so that tests can inject a task failure.
    return build_session("gistmill-tests", "local[*,2]", spark_conf)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to sample tables large enough to yield topics and related articles."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_folder(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
