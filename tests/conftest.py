import pytest

from cratehouse.plans.lakehouse import Lakehouse
from cratehouse.runtime import build_session
from tests import odd_tables
from tests.support import data_dir, settings, write_inputs

SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    # A zone with a DST transition in March exposes results that depend on the session time zone.
    "spark.sql.session.timeZone": "America/New_York",
    # Reduce planning, compilation and allocation overhead, which dominates run time on small tables.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "25",
    "spark.buffer.pageSize": "1m",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def house(spark, tmp_path):
    return Lakehouse(spark, tmp_path / "house")


@pytest.fixture
def shared_folder(spark, tmp_path_factory):
    """Yield an empty checkpoint directory that holds the session's scratch tables for one test."""
    checkpoint_dir = tmp_path_factory.mktemp("shared")
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with settings(spark, allow_core_confs), settings(
        spark, {"spark.checkpoint.dir": str(checkpoint_dir)}
    ):
        yield checkpoint_dir


@pytest.fixture(scope="session")
def sample_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_input_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("empty"),
        {name: [] for name in odd_tables.generate_input_tables()},
    )
