import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from wardline.operators.skew import BROADCAST_BYTES_SETTING
from wardline.session import build_session

# A time zone with a half-hour offset and DST exposes any dependence on the session time zone.
_SETTINGS = {
    "spark.driver.memory": "4g",
    # The tests run thousands of tiny jobs, whose generated code would fill the default code cache.
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", _SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_without_broadcasts(spark):
    """Return a session that treats every lookup table as too large to broadcast."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="module")
def _running_cases():
    with ThreadPoolExecutor(4) as pool:
        yield pool, {}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, _running_cases):
    """Run `check(name)` concurrently for the cases of a test parametrized by `name`.

    A single tiny Spark job leaves most cores idle, so the first case submits the checks for all
    selected cases of its test, and each case then waits for its own result.
    """
    pool, futures = _running_cases

    def run(check):
        for case in request.session.items:
            if case.function is request.function and case not in futures:
                futures[case] = pool.submit(check, case.callspec.params["name"])
        futures[request.node].result()

    return run
