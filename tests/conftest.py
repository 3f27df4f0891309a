import uuid

import pytest

from mallscope.plans.workspace import Workspace
from mallscope.session import build_session
from mallscope.sources.warehouse import Warehouse
from tests.support import data_dir, connect_duckdb


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Tests on small tables finish too quickly to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone far from the data's to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("mallscope-tests", "local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def spark_options(spark):
    """Override session options for one test and restore them afterwards."""
    original_options = {}

    def set_options(options):
        for key, value in options.items():
            original_options.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_options
    for key, value in original_options.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of sample tables, which are large enough to populate every cluster."""
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sample_db(sample_dir):
    return connect_duckdb(sample_dir)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "tables"))


@pytest.fixture
def work(spark, warehouse):
    """Create an empty workspace that stores both raw and derived tables in ``warehouse``."""
    return Workspace(spark, warehouse.root.path, warehouse.root.path)


@pytest.fixture
def namespace(spark, tmp_path):
    """Create a unique catalog namespace located in the test's temporary directory."""
    name = f"test_{uuid.uuid4().hex}"
    spark.sql(f"CREATE NAMESPACE {name} LOCATION '{tmp_path}/catalog'")
    return name
