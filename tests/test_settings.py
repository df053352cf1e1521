"""Tests for file-based business settings and Spark session configuration."""

from dataclasses import replace

import pytest

from stockflow.errors import ConfigurationError
from stockflow.plans.warehouse import Warehouse
from stockflow.session import RUNTIME_CONF, apply_runtime_conf
from stockflow.settings import DEFAULTS, Settings
from tests.chain import write_feeds
from tests.support import day, collect_tuples


def test_settings_file_overrides_only_specified_keys(tmp_path):
    (tmp_path / "s.toml").write_text(
        "latest_date = 2024-01-02\ngaps_as_zero = true\n[service_levels]\nhomecare = 0.94"
    )
    expected = replace(
        DEFAULTS,
        latest_date=day(2),
        gaps_as_zero=True,
        service_levels={"homecare": 0.94},
    )
    assert Settings.from_file(str(tmp_path / "s.toml")) == expected


@pytest.mark.parametrize(
    "content, complaint",
    [
        ("cover_dayz = 7", "cover_dayz"),
        ("cover_days = 0", "cover_days must be"),
        ("horizon_days = 7.5", "horizon_days must be"),
        ("default_service_level = 95", "fractions"),
        ("cost_basis = 'list'", "cost_basis must be"),
        ("earliest_date = 2024-02-01\nlatest_date = 2024-01-01", "lies after"),
        ("date_formats = ['dd/mm/yy']", "must have yyyy"),
        ("cover_days =", "cannot use the settings"),
    ],
)
def test_invalid_settings_are_rejected(tmp_path, content, complaint):
    (tmp_path / "s.toml").write_text(content)
    with pytest.raises(ConfigurationError, match=complaint):
        Settings.from_file(str(tmp_path / "s.toml"))


def test_date_bounds_prevent_outlier_dates_from_extending_series(
    spark, tmp_path, caplog
):
    sales = [
        (day(1), "S", "A", 3, 3),
        (day(2), "S", "A", 1, 1),
        ("2204-01-02", "S", "B", 9, 9),
    ]
    stock = [
        (day(2), "S", "A", 8),
        ("1924-01-02", "S", "B", 5),
        ("unknown", "S", "C", 5),
    ]
    data_dir = write_feeds(tmp_path, sales_daily=sales, inventory_daily=stock)
    warehouse = Warehouse.open(
        spark,
        data_dir,
        replace(DEFAULTS, earliest_date=day(-400), latest_date=day(400)),
    )
    assert collect_tuples(warehouse.fact_sales, "date", "sku_id", "units_sold") == [
        (day(1), "A", 3),
        (day(2), "A", 1),
    ]
    assert collect_tuples(warehouse.fact_inventory) == [
        (day(2), "S", "A", 8, 0, 4),
        (day(2), "S", "C", 0, 1, 0),
    ]
    assert all(
        f"left out 1 rows of {feed}" in caplog.text
        for feed in ("sales_daily", "inventory_daily")
    )


def test_opening_warehouse_does_not_modify_session_conf(spark, tiny_dir):
    session = spark.newSession()
    Warehouse.open(session, tiny_dir).fact_sales.collect()
    assert [session.conf.get(key, None) for key in RUNTIME_CONF] == [None] * len(
        RUNTIME_CONF
    )


def test_runtime_conf_preserves_user_overrides(spark):
    key = "spark.sql.files.openCostInBytes"
    spark.conf.set(key, "7m")
    value_with_override = apply_runtime_conf(spark).conf.get(key)
    spark.conf.unset(key)
    assert (value_with_override, apply_runtime_conf(spark).conf.get(key)) == (
        "7m",
        RUNTIME_CONF[key],
    )
