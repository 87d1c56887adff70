import os
from pathlib import Path

import pytest

from tests.awkward import write_edge_case_tables
from tests.comparison import ReferenceSqlRunner
from tests.made_up import write_tables
from wardhouse.operators.skew import HOT_KEY_ROWS_SETTING
from wardhouse.session import build_session
from wardhouse.sources.warehouse import Warehouse

SKEW_SETTINGS = {
    HOT_KEY_ROWS_SETTING: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        # The suite runs thousands of jobs too short to benefit from the optimizing JIT or large memory pages.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.buffer.pageSize": "2m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.stage.maxConsecutiveAttempts": "50",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sql(data_dir) -> ReferenceSqlRunner:
    return ReferenceSqlRunner(data_dir)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def awkward_sql(awkward_dir) -> ReferenceSqlRunner:
    return ReferenceSqlRunner(awkward_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def everything_hot(spark):
    """Force the skew-handling code paths by lowering the hot-key threshold and disabling auto-broadcast joins."""
    for key, value in SKEW_SETTINGS.items():
        spark.conf.set(key, value)
    yield
    for key in SKEW_SETTINGS:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def hot_spark(spark):
    """Create a separate session with the `everything_hot` skew settings always enabled."""
    session = spark.newSession()
    for key, value in SKEW_SETTINGS.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(params=["cold", "hot"])
def hot_and_cold(request):
    if request.param == "hot":
        request.getfixturevalue("everything_hot")
