"""Business parameters for loading, forecasting and planning."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from pathlib import Path

from stockflow.errors import ConfigurationError
from stockflow.functions.dates import (
    COMMON_DATE_FORMATS,
    ISO_DATE,
    date_format_to_regex,
)

COST_BASES = ("mean_margin", "margin_rate")

# Target service level for each product category, keyed by normalized label.
CATEGORY_SERVICE_LEVELS = {
    "dairy": 0.95,
    "grocery": 0.97,
    "snacks": 0.96,
    "beverages": 0.96,
    "home_care": 0.94,
    "personal_care": 0.94,
}


@dataclass(frozen=True)
class Settings:
    """All parameters and flags that affect results. Override values with ``dataclasses.replace``."""

    # Disable if no CSV value contains a line break; feeds are then read in a single pass.
    csv_line_breaks: bool = True
    # Disable to write curated tables as uncompressed CSV, which uses several times more storage.
    gzip_curated_csv: bool = True
    # The first matching format is used. Goods receipt date formats are not standardized across stores.
    date_formats: Sequence[str] = (ISO_DATE,)
    receipt_date_formats: Sequence[str] = COMMON_DATE_FORMATS

    # Sales and snapshots outside this date range are dropped, and the dropped row count is logged.
    earliest_date: date = date.min
    latest_date: date = date.max

    # Daily facts
    cover_days: int = 28
    outlier_iqr_factor: float = 1.5
    count_repeats_once: bool = False
    gaps_as_zero: bool = False

    # Replenishment inputs
    demand_days: int = 56
    cycle_days: int = 28
    default_lead_time: float = 3.0
    default_service_level: float = 0.95
    service_levels: Mapping[str, float] = field(
        default_factory=CATEGORY_SERVICE_LEVELS.copy
    )

    # Forecasts
    horizon_days: int = 28
    season_days: int = 7

    # Risk, orders and impact
    overstock_days: float = 45.0
    service_level_range: tuple[float, float] = (0.5, 0.999)
    target_cover_days: float = 30.0
    cost_basis: str = "mean_margin"
    impact_days: int = 30
    best_case_factor: float = 1.2
    worst_case_factor: float = 0.8

    def __post_init__(self):
        for name in (
            "cover_days",
            "demand_days",
            "cycle_days",
            "horizon_days",
            "season_days",
            "impact_days",
        ):
            days = getattr(self, name)
            if not isinstance(days, int) or days < 1:
                raise ConfigurationError(
                    f"{name} must be a whole number of at least 1, not {days!r}"
                )
        levels = (
            self.default_service_level,
            *self.service_levels.values(),
            *self.service_level_range,
        )
        if not all(0 < level < 1 for level in levels):
            raise ConfigurationError("service levels must be fractions between 0 and 1")
        if self.cost_basis not in COST_BASES:
            raise ConfigurationError(
                f"cost_basis must be one of {', '.join(COST_BASES)}"
            )
        if self.earliest_date > self.latest_date:
            raise ConfigurationError("earliest_date lies after latest_date")
        if not self.date_formats or not self.receipt_date_formats:
            raise ConfigurationError("at least one date format is needed")
        for date_format in (*self.date_formats, *self.receipt_date_formats):
            date_format_to_regex(date_format)

    def date_formats_of(self, feed_name: str) -> tuple[str, ...]:
        """Return the accepted date formats for a feed."""
        return tuple(
            self.receipt_date_formats
            if feed_name == "goods_receipts"
            else self.date_formats
        )

    @classmethod
    def from_file(cls, path: str) -> Settings:
        """Load settings from a local TOML file, using defaults for omitted keys."""
        try:
            return cls(**tomllib.loads(Path(path).read_text(encoding="utf-8")))
        except (OSError, TypeError, tomllib.TOMLDecodeError) as error:
            raise ConfigurationError(
                f"cannot use the settings in {path}: {error}"
            ) from error


DEFAULTS = Settings()
