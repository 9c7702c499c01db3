import os
from pathlib import Path

import pytest

from citydesk.session import build_session
from tests.odd_tables import generate_edge_case_tables
from tests.support import RULES, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with DST, which must not shift any wall-clock timestamp."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session._jvm.System.setProperty(
        "derby.system.home", str(tmp_path_factory.mktemp("derby"))
    )
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def input_of(tmp_path_factory):
    """Write the given rows, keyed by table name, to a new input folder. Other tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("input"), **tables)


@pytest.fixture
def result_of(spark, input_of):
    """Run a job on the given tables, using the default topic rules unless overridden."""
    return lambda job, **tables: job(
        spark, input_of(**{"topic_rules": RULES, **tables})
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
