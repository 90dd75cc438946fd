"""Sessions and data folders for the tests."""

import os

import pytest

from shelfmate import session as settings
from shelfmate.operators import threshold
from shelfmate.operators.matrix import Factors
from shelfmate.sources import scratch
from shelfmate.sources.sizes import get_size


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    # A failed task is tried once more, as it would be on a cluster.
    started = settings.build_session("tests", "local[*,2]", config)
    started.sparkContext.setLogLevel("OFF")
    yield started
    started.stop()


@pytest.fixture(scope="session")
def cramped(spark):
    """A session with limits so low that a few rows take the paths meant for huge, skewed tables."""
    other = spark.newSession()
    other.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    other.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    other.conf.set(settings.BROADCAST_BYTES.key, 0)
    other.conf.set(settings.HOT_KEY_ROWS.key, 6)
    other.conf.set(settings.PAIR_TILE_SIDE.key, 6)
    other.conf.set(settings.MATRIX_TILE_ENTRIES.key, 400)
    other.conf.set(settings.BUCKET_BYTES.key, 2000)
    return other


@pytest.fixture(scope="session")
def giant_prone(spark):
    """A session in which a dozen ratings can make a giant account, and all else is as usual."""
    other = spark.newSession()
    other.conf.set(settings.PAIR_TILE_SIDE.key, 10)
    return other


@pytest.fixture(params=["spark", "cramped"])
def session(request):
    """Run a test once with the plans for small tables and once with those for large ones."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds the sample tables at each scale."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def terms(monkeypatch):
    """Record how many terms each product hands to its tiles. No product has more cells."""
    recorded, cells = [], Factors.cells

    def spy(factors, *arguments, **options):
        recorded.append(threshold.compute_product_stats(factors).n_terms)
        return cells(factors, *arguments, **options)

    monkeypatch.setattr(Factors, "cells", spy)
    return recorded


@pytest.fixture
def passes(monkeypatch):
    """Make passes worthwhile on a few rows, and record the rows that each leaves unsettled."""
    left, one_pass = [], threshold.threshold_pass

    def spy(*arguments):
        found, work = one_pass(*arguments)
        left.append(work.n_plain + work.n_others)
        return found, work

    for name, value in dict(
        threshold_pass=spy, ROW_COST=2, LONG_ROW=2, DEEPENING=3
    ).items():
        monkeypatch.setattr(threshold, name, value)
    return left


@pytest.fixture(scope="module")
def eager(giant_prone):
    """A session with giants, in which a few hundred users need more than one tile."""
    session = giant_prone.newSession()
    session.conf.set("spark.shelfmate.pairTileSide", 10)
    session.conf.set("spark.shelfmate.matrixTileEntries", 5000)
    return session


@pytest.fixture
def written(monkeypatch):
    """Record the number of rows of each intermediate table."""
    recorded, write = [], scratch._write

    def spy(*arguments):
        stored, seen = write(*arguments)
        recorded.append(get_size(stored).rows)
        return stored, seen

    monkeypatch.setattr(scratch, "_write", spy)
    return recorded
