import os
from datetime import datetime

import pytest

from tests.awkward import generate_edge_case_tables
from tests.helpers import write_tables
from ticketloom.session import get_spark
from ticketloom.sources.tables import TableFolder
from ticketloom.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving time to expose unintended conversions of naive timestamps.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    # Retry failed tasks, as a cluster would.
    session = get_spark("local[*,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the sample data directory, at a scale factor large enough to train the models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        {table: [] for table in generate_edge_case_tables(seed=1)},
    )


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def warehouse(spark, tmp_path, awkward_dir):
    """Return a new warehouse seeded with the edge-case tables."""
    return Warehouse(
        spark, str(tmp_path / "warehouse"), TableFolder(spark, awkward_dir)
    )


@pytest.fixture
def warehouse_of(spark, tmp_path):
    """Return a factory that creates a warehouse seeded with the given rows."""
    return lambda tables: Warehouse(
        spark,
        str(tmp_path / "own"),
        TableFolder(spark, write_tables(tmp_path / "base", tables)),
    )


@pytest.fixture
def now():
    return datetime(2026, 9, 1)
