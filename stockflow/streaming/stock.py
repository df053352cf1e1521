"""Current stock and reorder alerts from the snapshot stream.

Each micro-batch is appended to the snapshot history, and the affected series are updated incrementally
from their stored state and new readings. The history is read only for series with a late
row or recount that could invalidate the state.
"""

from abc import abstractmethod
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.functions.columns import date_literal
from stockflow.operators.cleaning import dedup_by_key
from stockflow.operators.relational import join_summary, union_all
from stockflow.plans.cleaning.tables import clean_inventory
from stockflow.plans.facts.inventory import flag_stockouts, last_daily_snapshot
from stockflow.schemas import SERIES_KEYS, SERIES_DAY_KEYS, SNAPSHOT_COLUMNS
from stockflow.sources.scratch import staged
from stockflow.sources.stored_table import ChangeId
from stockflow.streaming.base import StreamJob

_LATEST_READING_COLUMNS = {
    "store_id": "string",
    "sku_id": "string",
    "as_of_date": "date",
    "on_hand_units": "double",
}
# A state covers snapshots through last_date; those before rests_on cannot affect it. The highest version is current.
_STATE_METADATA_COLUMNS = {"last_date": "date", "rests_on": "date", "version": "bigint"}


class _ReadingsJob(StreamJob):
    """Base class that maintains each day's latest snapshot and one state row per series."""

    def __init__(self, spark: SparkSession, folder: str, state: Mapping[str, str]):
        super().__init__(spark, folder)
        columns = {**_LATEST_READING_COLUMNS, **state, **_STATE_METADATA_COLUMNS}
        self.table = self._appended(
            "states",
            columns,
            lambda df: dedup_by_key(df, SERIES_KEYS, "version", "last"),
        )
        self._history = self._appended(
            "snapshots", SNAPSHOT_COLUMNS, last_daily_snapshot
        )

    def apply(self, batch: DataFrame, change: ChangeId) -> None:
        with staged(
            last_daily_snapshot(clean_inventory(batch)).filter("date IS NOT NULL")
        ) as incoming:
            self._history.add(incoming, change, combined=True)
            with staged(
                self.table.read(lambda states: _filter_by_series(states, incoming))
            ) as states:
                self._store(self._readings(incoming, states), change)

    def _readings(self, incoming: DataFrame, states: DataFrame) -> DataFrame:
        """Return readings that yield the same state as the full history for each series in the batch.

        ``incoming`` has one snapshot per series and day. Snapshots after the maximum ``last_date`` skip the state join.
        """
        (max_state_date,) = states.agg(F.max("last_date")).first()
        if max_state_date is None:
            return incoming
        is_after_max_date = F.col("date") > date_literal(max_state_date)
        with_state = join_summary(
            incoming.filter(~is_after_max_date), states, SERIES_KEYS
        )
        is_new = F.isnull("last_date") | (F.col("date") > F.col("last_date"))
        invalidating_rows = with_state.filter(
            ~is_new & (F.isnull("rests_on") | (F.col("date") >= F.col("rests_on")))
        )
        new_readings = union_all(
            [
                incoming.filter(is_after_max_date),
                with_state.filter(is_new).select(*SNAPSHOT_COLUMNS),
            ]
        )
        state_readings = states.select(
            *SERIES_KEYS,
            F.inline(F.array(*self._stand_ins())).alias("date", "on_hand_close"),
        )
        readings = union_all([state_readings.filter("date IS NOT NULL"), new_readings])
        if invalidating_rows.isEmpty():
            return readings
        return union_all(
            [
                _filter_by_series(readings, invalidating_rows, "left_anti"),
                self._history_of(invalidating_rows),
            ]
        )

    def _history_of(self, series: DataFrame) -> DataFrame:
        return self._history.read(
            lambda snapshots: _filter_by_series(snapshots, series)
        )

    def _store(self, readings: DataFrame, change: ChangeId | None = None) -> None:
        states = self._concluded(readings.select(*SERIES_DAY_KEYS, "on_hand_close"))
        self.table.add(
            states.withColumn("version", F.lit(self.table.runs.version)), change
        )

    def _stand_ins(self) -> list[Column]:
        """Return synthetic (date, reading) structs that reproduce a stored state when aggregated."""
        return [
            _reading_struct("as_of_date", F.col("on_hand_units")),
            _reading_struct("last_date", F.lit(None)),
        ]

    @abstractmethod
    def _concluded(self, readings: DataFrame) -> DataFrame:
        """Aggregate readings into one state row per series."""


class CurrentStock(_ReadingsJob):
    """Tracks the latest non-null reading per series."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, state={})

    def read(self) -> DataFrame:
        return flag_stockouts(
            self.table.read()
            .filter("as_of_date IS NOT NULL")
            .select(*_LATEST_READING_COLUMNS)
        )

    def _concluded(self, readings: DataFrame) -> DataFrame:
        return (
            readings.groupBy(*SERIES_KEYS)
            .agg(*_latest_reading_aggs())
            .withColumn("rests_on", F.col("as_of_date"))
        )


class ReorderAlerts(_ReadingsJob):
    """Tracks series whose latest reading is below their reorder point in ``inputs``, and when they fell below it."""

    _ALERT = {"reorder_point": "double", "below_since": "date"}

    def __init__(self, spark: SparkSession, folder: str, inputs: DataFrame):
        super().__init__(spark, folder, self._ALERT)
        self._reorder_points = inputs.select(*SERIES_KEYS, "reorder_point")

    def read(self) -> DataFrame:
        return (
            self.table.read()
            .filter("on_hand_units < reorder_point")
            .select(*_LATEST_READING_COLUMNS, *self._ALERT)
        )

    def reassess(self) -> None:
        """Recompute state for series whose reorder point has changed. Call before resuming from an existing folder."""
        stored_reorder_points = self.table.read().select(
            *SERIES_KEYS, F.col("reorder_point").alias("earlier")
        )
        changed = join_summary(
            stored_reorder_points, self._reorder_points, SERIES_KEYS
        ).filter("NOT earlier <=> reorder_point")
        if not changed.isEmpty():
            self._store(self._history_of(changed))

    def _stand_ins(self) -> list[Column]:
        alert_readings = _reading_struct(
            "rests_on", F.col("reorder_point")
        ), _reading_struct("below_since", F.col("on_hand_units"))
        return [*super()._stand_ins(), *alert_readings]

    def _concluded(self, readings: DataFrame) -> DataFrame:
        day = F.col("date")
        has_enough_stock = F.col("on_hand_close") >= F.col("reorder_point")
        is_still_below = ~has_enough_stock & (
            F.isnull("last_enough") | (day > F.col("last_enough"))
        )
        return (
            join_summary(readings, self._reorder_points, SERIES_KEYS)
            .withColumn(
                "last_enough",
                F.max(F.when(has_enough_stock, day)).over(
                    Window.partitionBy(*SERIES_KEYS)
                ),
            )
            .groupBy(*SERIES_KEYS)
            .agg(
                *_latest_reading_aggs(),
                F.max("reorder_point").alias("reorder_point"),
                F.max("last_enough").alias("rests_on"),
                F.min(F.when(is_still_below, day)).alias("below_since"),
            )
        )


def _filter_by_series(
    df: DataFrame, series: DataFrame, how: str = "left_semi"
) -> DataFrame:
    return df.join(series.select(*SERIES_KEYS).distinct(), list(SERIES_KEYS), how)


def _reading_struct(date_column: str, units: Column) -> Column:
    return F.struct(
        F.col(date_column).alias("date"), units.cast("double").alias("on_hand_close")
    )


def _latest_reading_aggs() -> list[Column]:
    reading_date = F.when(F.isnotnull("on_hand_close"), F.col("date"))
    return [
        F.max("date").alias("last_date"),
        F.max(reading_date).alias("as_of_date"),
        F.max_by("on_hand_close", reading_date).alias("on_hand_units"),
    ]
