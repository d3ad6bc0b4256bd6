import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ledgersync.sources.tables import from_parquet
from tests import made_up


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        # Use a time zone with daylight saving time to expose time zone dependencies.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def shop_folder(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("shop"), made_up.SHOP)


@pytest.fixture
def shop(spark, shop_folder):
    return from_parquet(spark, shop_folder)


@pytest.fixture
def sources_of(spark, tmp_path_factory):
    """Return a factory that builds sources from per-table rows; omitted tables are empty."""

    def build_sources(**tables):
        return from_parquet(
            spark, made_up.write_tables(tmp_path_factory.mktemp("rows"), tables)
        )

    return build_sources


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "stored")
