import os

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def table_root(data_root):
    """Path of one table folder (sf0.001, sf0.01, sf0.1 or odd); tests of a folder that is absent are skipped."""
    def resolve(name):
        path = os.path.join(data_root, name)
        if not os.path.isdir(path):
            pytest.skip(f"no {name} tables under {data_root}")
        return path
    return resolve
