"""Tests for JDBC reads and writes, run against the embedded database."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError
from quoteloom.sources.database import SETTING_PREFIX, Database, TableDefinition
from tests.compare import assert_rows
from tests.samples import make_timestamp, create_df

PRICES = TableDefinition("prices", {"code": "label", "price": "double"}, ["code"])


def prices(spark, *rows):
    return create_df(spark, rows, "code string, price double")


def test_upsert_deduplicates_rows_from_task_retries(spark, database):
    database.upsert(prices(spark, ("0", 1.0), ("0", 1.0), ("8000", 2.0)), PRICES)
    database.upsert(
        prices(spark, ("0", None), ("0", None), ("ffff", 3.0), ("ffff", 3.0)), PRICES
    )
    assert_rows(
        database.read(PRICES, "code"), [("0", None), ("8000", 2.0), ("ffff", 3.0)]
    )


def test_upsert_rolls_back_updates_when_insert_fails(spark, database):
    database.upsert(prices(spark, ("a", 1.0)), PRICES)
    with pytest.raises(Py4JJavaError):
        database.upsert(prices(spark, ("a", 2.0), ("b", 3.0), ("b", 4.0)), PRICES)
    assert_rows(database.read(PRICES, "code"), [("a", 1.0)])


def test_connection_is_configured_from_settings_and_repr_hides_password(
    spark, settings
):
    assert Database.configured(spark) is None
    # Dummy credentials for this test only.
    config = {
        "url": "jdbc:mysql://db/gold",
        "user": "u",
        "password": "made-up",
        "connections": "2",
    }
    settings({SETTING_PREFIX + name: value for name, value in config.items()})

    database = Database.configured(spark)
    assert (database.url, database.connections) == (config["url"], 2)
    assert database.properties == {"user": "u", "password": "made-up"}
    assert "made-up" not in repr(database)


@pytest.fixture
def daylight_saving_jvm(spark):
    timezone_cls = spark._jvm.java.util.TimeZone
    original_timezone = timezone_cls.getDefault()
    timezone_cls.setDefault(timezone_cls.getTimeZone("America/New_York"))
    yield
    timezone_cls.setDefault(original_timezone)
