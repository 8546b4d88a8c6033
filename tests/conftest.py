from __future__ import annotations

import pytest

from crystalyard.session import build_session
from crystalyard.sources.landed import LandingZone
from tests.awkward import generate_edge_case_tables
from tests.tables import LARGE_DATA_CONFIG, write_input_tables, get_scale_dir


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # The tests run many short queries, so the optimizing JIT compiler costs more time than it saves.
        # A small young generation keeps the JVM's memory footprint low.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Xmn384m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("crystalyard tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings, and restore them after the test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    configure(LARGE_DATA_CONFIG)


@pytest.fixture(scope="session")
def elements(spark):
    return LandingZone(spark, get_scale_dir("sf0.001")).elements


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_input_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def inbox(tmp_path):
    """Return a target directory for ``write_input_tables``."""
    return tmp_path / "landed"


@pytest.fixture
def workspace(tmp_path):
    """Return an output directory whose name contains a space, glob characters and non-ASCII characters."""
    return str(tmp_path / "work [試料]")
