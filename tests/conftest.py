import os
from pathlib import Path

import pytest

from stockflow.session import get_session
from tests.chain import write_edge_case_feeds, write_feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "stockflow-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of sample feeds, which contain a few hundred typical series."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write feeds with a few dozen series covering every kind of data quality issue."""
    return write_edge_case_feeds(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def tiny_dir(tmp_path_factory) -> str:
    """Write one day of sales and a different day of inventory, with no orders or master data."""
    return write_feeds(
        tmp_path_factory.mktemp("tiny"),
        sales_daily=[
            ("2024-01-03", "S1", "A", 4, 6),
            ("2024-01-03", "S2", "A", None, None),
        ],
        inventory_daily=[("2024-01-06", "S1", "A", 0), ("2024-01-06", "S3", "B", 9)],
    )
