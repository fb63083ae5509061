import os
from pathlib import Path

import pytest

from tallyworks.session import create_local_session
from tests.support.tables import write_edge_case_copy, write_empty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Disable AQE partition coalescing, so that small inputs are distributed the way large ones would be.
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    session = create_local_session(cores=4, memory="6g", settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Multi-file copies of the smallest sample tables, with nulls throughout and a third of the rows skewed to one key."""
    return write_edge_case_copy(
        Path(os.environ["TEST_DATA_DIR"]) / "sf0.001",
        tmp_path_factory.mktemp("awkward"),
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))
