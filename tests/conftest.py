import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from etlcraft.testing import duckdb_views

TABLES = ["place_snapshots", "file_events", "hdi_raw", "wdi_raw", "wdi_responses", "raw_customers",
          "raw_products", "raw_orders", "metric_history"]


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
               .config("spark.ui.showConsoleProgress", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def duck(tables):
    con = duckdb.connect()
    duckdb_views(con, tables, TABLES)
    return con


@pytest.fixture
def workdir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
