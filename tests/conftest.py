import os

import pytest

from orderloom.plans.lake import Lake
from orderloom.session import build_session
from orderloom.settings import Settings
from tests.running import CLUSTER_LIKE_CONF
from tests.samples import generate_edge_case_tables, write_input_tables

# Tests are too short to amortize the overhead of the optimizing JIT compiler or a concurrent garbage collector.
TEST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms3g"
)


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": TEST_JVM_OPTIONS,
    }
    session = build_session("orderloom-tests", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings, then restore the original values on teardown."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(configure):
    configure(CLUSTER_LIKE_CONF)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, Settings.under(str(tmp_path / "lake")))


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_input_tables(tmp_path_factory.mktemp("empty"))
