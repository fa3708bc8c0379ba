"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from termtally.operators import packing
from termtally.operators.joins import BROADCAST_SETTING
from termtally.operators.reuse import SMALL_TABLE_ROWS_KEY
from termtally.session import build_session


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "2m",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of a test."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(params=["fits", "large_vocabulary", "many_classes"])
def any_size(request, configure, monkeypatch):
    """Run a test with three sets of size thresholds, so tiny inputs cover large-input code paths."""
    if request.param != "fits":
        configure({BROADCAST_SETTING: 1500, "spark.sql.autoBroadcastJoinThreshold": -1})
    if request.param == "many_classes":
        configure({SMALL_TABLE_ROWS_KEY: 1, BROADCAST_SETTING: 100})
        monkeypatch.setattr(packing, "MAX_LANES", 2)
