"""Per-series replenishment inputs: demand, lead time, service level and derived quantities."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.arrays import array_mean, array_std_dev
from stockflow.functions.columns import ColumnOrName, as_column, lookup_value
from stockflow.functions.normal import normal_quantile
from stockflow.functions.numeric import round_up, round_half_even, zero_below
from stockflow.operators.quantiles import Quantiles
from stockflow.operators.timelines import Timelines
from stockflow.schemas import CURATED_COLUMNS, REPLENISHMENT_INPUTS, SERIES_KEYS
from stockflow.session import run_concurrently
from stockflow.settings import DEFAULTS, Settings
from stockflow.sources.scratch import checkpoint


def compute_demand_stats(
    sales: Timelines, days: int = DEFAULTS.demand_days
) -> DataFrame:
    """Compute the mean and sample standard deviation of units sold per series over the last ``days`` days.

    Missing days count as 0.
    """
    return sales.over(sales.period.last(days)).frame.select(
        *sales.attributes,
        array_mean("units_sold").alias("avg_daily_demand"),
        array_std_dev("units_sold").alias("demand_std_dev"),
    )


def round_demand(df: DataFrame) -> DataFrame:
    """Round the demand statistics to their published precision. Downstream steps use the rounded values."""
    return df.withColumns(
        {name: round_half_even(name) for name in ("avg_daily_demand", "demand_std_dev")}
    )


class LeadTimes(NamedTuple):
    """Median lead times for each series with orders (column ``own_median``) and across all orders."""

    by_series: DataFrame
    overall: float | None


def compute_median_lead_times(orders: DataFrame) -> LeadTimes | None:
    """Eagerly compute the per-series and overall medians in parallel. Return None if required columns are missing."""
    if not {*SERIES_KEYS, "lead_time_days"} <= set(orders.columns):
        return None
    quantiles = Quantiles(orders, "lead_time_days")
    median_tasks = {
        "by_series": lambda: checkpoint(
            quantiles.per_group(SERIES_KEYS, own_median=0.5)
        ),
        "overall": lambda: quantiles.overall(0.5)[0],
    }
    return LeadTimes(
        **run_concurrently(
            orders.sparkSession, lambda name: median_tasks[name](), median_tasks
        )
    )


def median_lead_time(
    df: DataFrame,
    lead_times: LeadTimes | None,
    default: float = DEFAULTS.default_lead_time,
) -> DataFrame:
    """Add ``lead_time_days``, floored at 0, and its ``source``.

    Uses the series median, falling back to the overall median and then to ``default``.
    """
    if lead_times:
        overall_median = lead_times.overall
        series = df.join(lead_times.by_series, list(SERIES_KEYS), "left")
    else:
        overall_median = None
        series = df.withColumn("own_median", F.lit(None))
    fallback, fallback_source = (
        (default, "default") if overall_median is None else (overall_median, "overall")
    )
    return series.withColumns(
        {
            "lead_time_days": zero_below(
                F.coalesce("own_median", F.lit(float(fallback)))
            ),
            "source": F.when(F.isnull("own_median"), fallback_source).otherwise(
                "series"
            ),
        }
    ).drop("own_median")


def service_level(
    df: DataFrame,
    catalog: DataFrame | None,
    levels: Mapping[str, float] = DEFAULTS.service_levels,
    default: float = DEFAULTS.default_service_level,
) -> DataFrame:
    """Add ``service_level_target`` by SKU category, using ``default`` for unmapped categories and unknown SKUs."""
    if catalog is None or "category" not in catalog.columns or not levels:
        return df.withColumn("service_level_target", F.lit(default))
    targets = catalog.select(
        "sku_id", lookup_value("category", levels).alias("service_level_target")
    )
    return df.join(targets, "sku_id", "left").fillna({"service_level_target": default})


def service_z_score(
    df: DataFrame,
    level: ColumnOrName = "service_level_target",
    bounds: tuple[float, float] | None = None,
) -> DataFrame:
    """Add ``service_level`` (``level``, clamped to ``bounds`` if given) and its normal quantile ``z``."""
    if bounds:
        level = F.least(F.greatest(level, F.lit(bounds[0])), F.lit(bounds[1]))
    return df.withColumn("service_level", as_column(level)).withColumn(
        "z", normal_quantile("service_level")
    )


def safety_stock(df: DataFrame, into: str = "safety_stock") -> DataFrame:
    """Add the safety stock that covers demand variability during the lead time."""
    return df.withColumn(
        into, F.col("z") * F.col("demand_std_dev") * F.sqrt("lead_time_days")
    )


def reorder_point(df: DataFrame, into: str = "reorder_point") -> DataFrame:
    """Add the reorder point: lead time demand plus safety stock."""
    return df.withColumn(
        into,
        F.col("avg_daily_demand") * F.col("lead_time_days") + F.col("safety_stock"),
    )


def cycle_order_qty(df: DataFrame, days: int = DEFAULTS.cycle_days) -> DataFrame:
    """Add ``recommended_order_qty``: one cycle's demand, rounded up, regardless of on-hand stock."""
    return df.withColumn(
        "recommended_order_qty",
        F.greatest(round_up(F.col("avg_daily_demand") * days), F.lit(0.0)),
    )


def replenishment_inputs(
    sales: Timelines,
    lead_times: LeadTimes | None,
    catalog: DataFrame | None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the curated replenishment inputs, one row per series. Values are rounded only after all are computed."""
    return (
        compute_demand_stats(sales, settings.demand_days)
        .transform(median_lead_time, lead_times, settings.default_lead_time)
        .transform(
            service_level,
            catalog,
            settings.service_levels,
            settings.default_service_level,
        )
        .transform(service_z_score)
        .transform(safety_stock)
        .transform(reorder_point)
        .transform(cycle_order_qty, settings.cycle_days)
        .transform(round_demand)
        .withColumns(
            {
                name: round_half_even(name, 2)
                for name in ("safety_stock", "reorder_point")
            }
        )
        .select(*CURATED_COLUMNS[REPLENISHMENT_INPUTS])
    )
