import os
from pathlib import Path

import pytest

from carelake.session import session_builder
from carelake.sources.store import Store, create_tables
from tests.odd_tables import write_tables

pytest.register_assert_rewrite("tests.comparing")

TEST_SPARK_CONFIG = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}


def require_env_folder(env_var: str) -> Path:
    """Return the directory named by an environment variable, or skip the test if it is unset."""
    if env_var not in os.environ:
        pytest.skip(f"{env_var} is not set")
    return Path(os.environ[env_var])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder()
        .master("local[*]")
        .config(map=TEST_SPARK_CONFIG)
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the root directory of the sf0.001, sf0.01 and sf0.1 datasets."""
    return require_env_folder("TEST_DATA_DIR")


@pytest.fixture(scope="session")
def data_dir(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return create_tables(spark, str(tmp_path / "store"))


@pytest.fixture
def run_on(spark, tmp_path):
    """Return a function that runs a predefined query on tables containing only the given rows."""
    return lambda query, **tables: query(spark, write_tables(tmp_path, tables))


@pytest.fixture
def configure(spark):
    """Override Spark SQL options for one test and restore them afterwards."""
    original_conf = {}

    def set_options(options: dict[str, object]) -> None:
        for name, value in options.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_options
    for name, value in original_conf.items():
        spark.conf.set(name, value)
