"""A multiplicative demand model: a series' recent level times one factor for each group that a day belongs to.

Factors are fitted sequentially, from coarse to fine groups, each as the ratio of actual units to the
current prediction. A prior shrinks the ratio toward 1, so low-volume series follow their store's weekly
seasonality while high-volume series learn their own. The model grows with the series count and is stored as tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.columns import date_literal
from stockflow.functions.numeric import zero_below
from stockflow.schemas import SERIES_KEYS
from stockflow.sources.files import write_table
from stockflow.sources.filesystem import join_path
from stockflow.sources.scratch import checkpoint

# Prior strength: at this many expected units, a group's observed ratio and the prior have equal weight.
PRIOR_UNITS = 20.0
# Half-life of the exponential decay weights used to estimate the level.
HALF_LIFE_DAYS = 28.0


@dataclass(frozen=True)
class FactorModel:
    """A multiplicative factor model stored in ``folder``.

    ``factors`` maps each factor to its grouping keys: ``weekday``, ``promotion``, ``holiday`` or any non-null
    series attribute. Daily rows must include those attributes, ``category`` and the calendar flags.
    """

    folder: str
    factors: Mapping[str, Sequence[str]]

    def train(self, daily_df: DataFrame, target: str, cutoff: date) -> None:
        """Fit on non-null ``target`` values up to and including the cutoff, and save the model."""
        train_df = checkpoint(self._training_cells(daily_df, target, cutoff))
        smoothed_ratio = (F.sum("actual") + PRIOR_UNITS) / (
            F.sum(F.col("flat") * F.col("scale")) + PRIOR_UNITS
        )
        for name, keys in self.factors.items():
            train_df = _apply_factor(
                train_df,
                self._store(
                    name, train_df.groupBy(*keys).agg(smoothed_ratio.alias("factor"))
                ),
                keys,
            )
        level = F.try_divide(
            F.sum("recent_actual"), F.sum(F.col("recent_days") * F.col("scale"))
        )
        levels_df = self._store(
            "levels",
            train_df.groupBy(*SERIES_KEYS, "category").agg(level.alias("level")),
        )
        self._store(
            "usual_levels",
            levels_df.groupBy("category").agg(F.avg("level").alias("usual_level")),
        )

    def predict(self, daily_df: DataFrame) -> DataFrame:
        """Add ``expected_units`` using the saved model. Series without history fall back to their category's mean level."""

        def read_model_table(name: str) -> DataFrame:
            return daily_df.sparkSession.read.parquet(join_path(self.folder, name))

        scored_df = (
            _with_day_types(daily_df)
            .withColumn("scale", F.lit(1.0))
            .join(
                read_model_table("levels").drop("category"), list(SERIES_KEYS), "left"
            )
            .join(read_model_table("usual_levels"), "category", "left")
        )
        for name, keys in self.factors.items():
            scored_df = _apply_factor(scored_df, read_model_table(name), keys)
        expected_units = F.coalesce("level", "usual_level", F.lit(0.0)) * F.col("scale")
        return scored_df.select(
            *daily_df.columns, expected_units.alias("expected_units")
        )

    def _training_cells(
        self, daily_df: DataFrame, target: str, cutoff: date
    ) -> DataFrame:
        """Aggregate training rows by series and factor keys. ``flat`` is the baseline prediction from the series mean."""
        group_keys = dict.fromkeys(
            [
                *SERIES_KEYS,
                "category",
                *(key for keys in self.factors.values() for key in keys),
            ]
        )
        actual = zero_below(target)
        age_days = F.datediff(date_literal(cutoff), "date")
        weight = F.pow(F.lit(0.5), age_days / HALF_LIFE_DAYS)
        series_window = Window.partitionBy(*SERIES_KEYS)
        return (
            _with_day_types(daily_df.filter((age_days >= 0) & F.isnotnull(target)))
            .groupBy(*group_keys)
            .agg(
                F.count("*").alias("days"),
                F.sum(actual).alias("actual"),
                F.sum(weight).alias("recent_days"),
                F.sum(weight * actual).alias("recent_actual"),
            )
            .withColumn(
                "flat",
                F.col("days")
                * F.sum("actual").over(series_window)
                / F.sum("days").over(series_window),
            )
            .withColumn("scale", F.lit(1.0))
        )

    def _store(self, name: str, df: DataFrame) -> DataFrame:
        return write_table(df, join_path(self.folder, name))


def _with_day_types(daily_df: DataFrame) -> DataFrame:
    return daily_df.withColumns(
        {
            "weekday": F.weekday("date"),
            "promotion": F.col("promo_flag") != 0,
            "holiday": F.col("holiday_flag") != 0,
        }
    )


def _apply_factor(
    df: DataFrame, factor_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    scale = F.col("scale") * F.ifnull("factor", F.lit(1.0))
    return (
        df.join(factor_df, list(join_keys), "left")
        .withColumn("scale", scale)
        .drop("factor")
    )
