"""Analysis job that reads the curated tables and writes one table per report.

Sections run concurrently. Each writes its main table first and derives its other reports from
the materialized copy to avoid recomputation.
"""

from collections.abc import Callable, Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from stockflow.errors import InputError, ValidationError
from stockflow.jobs.etl import log_report
from stockflow.operators.period import Period
from stockflow.plans.demand import profile
from stockflow.plans.facts.quality import profile_tables, quality_summary
from stockflow.plans.forecast import backtest, scores
from stockflow.plans.replenishment import impact, policy
from stockflow.plans.risk import segments, stockouts
from stockflow.plans.warehouse import Warehouse
from stockflow.schemas import FACT_INVENTORY, FACT_SALES, REPLENISHMENT_INPUTS
from stockflow.session import run_concurrently
from stockflow.settings import DEFAULTS, Settings
from stockflow.sources.curated import curated_paths, read_curated
from stockflow.sources.files import write_table
from stockflow.sources.filesystem import join_path
from stockflow.sources.scratch import working_folder


def run_analysis(
    spark: SparkSession,
    curated_folder: str,
    report_folder: str,
    settings: Settings = DEFAULTS,
    curated_format: str = "csv",
    report_format: str = "parquet",
    limits_folder: str | None = None,
) -> DataFrame:
    """Overwrite every report in ``report_folder`` and return the number of rows written for each.

    Also logs a profile of the curated tables. Orders are unconstrained unless ``limits_folder`` points to raw
    feeds whose products and planning settings define the minimum order quantity, shelf life and capacity.
    """

    def write_report(name: str, report: DataFrame) -> DataFrame:
        return write_table(report, join_path(report_folder, name), report_format)

    limits = Warehouse.open(spark, limits_folder, settings) if limits_folder else None
    if limits and not any(
        name in limits.raw for name in ("products", "planning_settings")
    ):
        raise InputError(
            f"missing in {limits_folder}: table products or table planning_settings"
        )
    with working_folder(spark, "analysis") as staging_folder:
        curated = _load_curated_tables(
            spark, curated_folder, curated_format, staging_folder
        )
        reports = _AnalysisRun(spark, curated, settings, write_report, limits).run()
    return (
        quality_summary(reports)
        .withColumnRenamed("table_name", "report")
        .drop("outlier_count")
    )


def _load_curated_tables(
    spark: SparkSession, folder: str, file_format: str, staging_folder: str
) -> dict[str, DataFrame]:
    """Load the curated tables. CSV is parsed, validated and staged as Parquet once, since many reports read it."""
    tables = read_curated(spark, folder, file_format)

    def stage_table(name: str) -> DataFrame:
        try:
            return write_table(tables[name], join_path(staging_folder, name))
        except (PySparkException, Py4JJavaError) as error:
            raise InputError(
                f"cannot read {curated_paths(spark, folder, file_format)[name]}"
            ) from error

    return (
        tables
        if file_format == "parquet"
        else run_concurrently(spark, stage_table, tables)
    )


class _AnalysisRun:
    """A single analysis of the curated tables. ``write_report`` writes a named report and returns the stored copy."""

    def __init__(
        self,
        spark: SparkSession,
        curated: Mapping[str, DataFrame],
        settings: Settings,
        write_report: Callable[[str, DataFrame], DataFrame],
        limits: Warehouse | None,
    ):
        self.spark = spark
        self.curated = curated
        self.sales = curated[FACT_SALES]
        self.stock = curated[FACT_INVENTORY]
        self.inputs = curated[REPLENISHMENT_INPUTS]
        self.settings = settings
        self.write = write_report
        self.limits = limits
        self.written: dict[str, DataFrame] = {}

    def run(self) -> dict[str, DataFrame]:
        """Write all reports and return them keyed by name."""
        sections = {
            "forecasts": self.forecasts,
            "risk": self.risk,
            "orders": self.orders,
            "stockouts": self.stockouts,
            "demand": self.demand,
            "profile": lambda: log_report(
                "curated_profile", profile_tables(self.curated)
            ),
        }
        run_concurrently(self.spark, lambda name: sections[name](), sections)
        return dict(sorted(self.written.items()))

    def publish(self, **reports: DataFrame) -> None:
        """Write reports concurrently."""
        self.written.update(
            run_concurrently(
                self.spark, lambda name: self.write(name, reports[name]), reports
            )
        )

    def demand(self) -> None:
        """Write the calendar demand profiles and the top-selling SKUs."""
        self.publish(
            **profile.calendar_profile(self.sales),
            top_skus=profile.top_skus(self.sales),
        )

    def forecasts(self) -> None:
        """Write the forecast backtest and its accuracy reports."""
        period = Period.observed(self.sales)
        if period is None:
            raise ValidationError(f"{FACT_SALES} has no dated rows")
        self.publish(
            forecast_backtest=backtest.forecast_backtest(
                self.sales, period, self.settings
            )
        )
        forecasts = self.written["forecast_backtest"]
        errors = scores.regression_errors(forecasts)
        self.publish(
            forecast_scorecard=scores.forecast_scorecard(forecasts),
            category_scorecard=scores.category_scorecard(forecasts),
            actual_vs_forecast=scores.actual_vs_forecast(forecasts),
            forecast_error_histogram=scores.error_histogram(errors),
            forecast_error_density=scores.error_density(errors),
        )

    def risk(self) -> None:
        """Write the inventory risk segments and the top stockout and overstock risks."""
        self.publish(
            inventory_risk=segments.inventory_risk(
                self.stock, self.inputs, self.settings.overstock_days
            )
        )
        risk = self.written["inventory_risk"]
        self.publish(
            risk_segment_counts=segments.count_risk_segments(risk),
            top_stockout_risk=segments.top_stockout_risk(risk),
            top_overstock_risk=segments.top_overstock_risk(risk),
        )

    def stockouts(self) -> None:
        """Write the stockout breakdowns by category and store."""
        contribution = stockouts.store_contribution(self.stock)
        self.publish(
            stockout_investigation=stockouts.build_investigation_table(
                self.stock, self.inputs
            ),
            top_stores_per_category=stockouts.top_stores_per_category(contribution),
            top_stockout_stores=stockouts.top_stockout_stores(contribution),
        )

    def orders(self) -> None:
        """Write the replenishment policy and its impact summary."""
        inputs = self.inputs
        if self.limits:
            inputs = policy.with_order_limits(
                inputs, self.limits.catalog, self.limits.planning_settings
            )
        plan = policy.replenishment_policy(
            inputs, self.stock, self.sales, self.settings
        )
        self.publish(replenishment_policy=plan)
        self.publish(
            impact_summary=impact.impact_summary(
                self.written["replenishment_policy"], self.settings
            )
        )
