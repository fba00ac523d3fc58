import os

import pytest

from shelfrank.session import build_session
from tests.shops import (
    make_dirty_shop,
    make_wishlist_driven_shop,
    make_shop_from_counts,
    write_shop,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with daylight saving time to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("dirty"), make_dirty_shop())


@pytest.fixture(scope="session")
def planted_dir(tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("planted"), make_wishlist_driven_shop())


@pytest.fixture(scope="session")
def flat_dir(tmp_path_factory):
    """A dataset of twelve products with identical view counts."""
    counts = {
        product_id: (3, product_id, 1 + product_id % 4, 1 + product_id % 5)
        for product_id in range(1, 13)
    }
    return write_shop(tmp_path_factory.mktemp("flat"), make_shop_from_counts(counts))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("empty"), {})
