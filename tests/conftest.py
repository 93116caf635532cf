import os
from pathlib import Path

import pytest

from faremart.operators.lookups import Lookups
from faremart.schemas import to_ddl
from faremart.session import build_session
from faremart.sources.tables import INPUT_TABLES
from faremart.sources.warehouse import Warehouse
from tests import awkward, builders


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        # Use a time zone with DST to expose timestamps that do not stay timezone-naive.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def training_dir():
    """Return a data directory with enough history to train the models."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return builders.write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from rows using the named input table's schema."""
    return lambda name, rows: spark.createDataFrame(
        builders.to_arrow_table(name, rows), to_ddl(INPUT_TABLES[name])
    )


@pytest.fixture(scope="session")
def lookups(table):
    return Lookups.from_text(
        table("ref_airports", builders.AIRPORTS),
        table("ref_allowed_values", builders.ALLOWED_VALUES),
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
