import os
from contextlib import contextmanager

import pytest

from pricegrove.session import build_session
from pricegrove.sources import commits
from pricegrove.sources.tables import Tables
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        # Retry failed tasks, as a cluster would.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # The tests run thousands of tiny jobs, so buffer allocation and code compilation dominate the runtime.
        "spark.buffer.pageSize": "1m",
        "spark.broadcast.blockSize": "256k",
        "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "10",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def small(spark, small_dir):
    return Tables(spark, small_dir)


@pytest.fixture(scope="session")
def odd(spark, odd_dir):
    return Tables(spark, odd_dir)


@pytest.fixture
def stopping(monkeypatch):
    """Return a context manager that simulates a job failure just before or just after a commit is published."""
    original_create_marker = commits.create_marker

    @contextmanager
    def inject_failure(published: bool = False):
        def failing_create_marker(spark, name):
            if published:
                original_create_marker(spark, name)
            raise InterruptedError("stopped for the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(commits, "create_marker", failing_create_marker)
            yield

    return inject_failure
