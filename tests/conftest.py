import os

import pytest

from halfmile.session import build_session
from tests.support.awkward import make_edge_case_tables, write_tables
from tests.support.world import World

# TEST_TABLES is an optional comma-separated list of folders in TEST_DATA_DIR to test every job against.
TABLE_SETS = os.environ.get("TEST_TABLES", "awkward").split(",")
also_on_sample_tables = pytest.mark.parametrize(
    "world", dict.fromkeys([*TABLE_SETS, "sf0.01"]), indirect=True
)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # On tables this small, the JVM's optimising compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so the tests use an unusual one.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    """Return the hand-built edge case dataset."""
    return World(
        write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())
    )


@pytest.fixture(scope="session")
def sample():
    """Return a function that opens a sample dataset by name."""
    return lambda name: World(os.path.join(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session", params=TABLE_SETS)
def world(request, awkward, sample):
    """Provide each dataset that every job is tested against."""
    return awkward if request.param == "awkward" else sample(request.param)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)
