import os
from pathlib import Path

import pytest

from tests.awkward_tables import EdgeCaseTableGenerator
from tests.support import session_settings, write_tables
from ticketloom.session import build_session
from ticketloom.sources.store import Store

JVM_OPTIONS = [
    # Text handling must not depend on the machine's locale.
    "-Dfile.encoding=US-ASCII",
    # The tests run many short jobs, so the optimizing JIT compiler costs more time than it saves.
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Day, week and month boundaries must be UTC regardless of the session time zone, so test in a zone with DST.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "TEST_DATA_DIR does not name the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), EdgeCaseTableGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session", params=["sf0.01", "awkward"])
def data_dir(request, data_root, awkward_dir) -> str:
    """Return the input directory, parametrized over the realistic and edge-case datasets."""
    return awkward_dir if request.param == "awkward" else str(data_root / request.param)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def spread_out(spark):
    """Disable partition coalescing and automatic broadcast joins so that small inputs are shuffled like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield
