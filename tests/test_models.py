"""Tests for the ML models: holdout accuracy, no temporal leakage, and deterministic results."""

import random
from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest

from stockflow.errors import ConvergenceError
from stockflow.models import queries, robust_regression, weekday_clusters
from stockflow.models.robust_regression import fit_least_absolute_error
from stockflow.models.stockout_probability import build_examples_at_intervals
from stockflow.models.weekday_clusters import (
    cluster_weekday_profiles,
    compute_weekday_profiles,
)
from stockflow.plans.warehouse import Warehouse
from tests.brute_force import SERIES_KEYS
from tests.chain import DAYS, copy_feeds, write_feeds
from tests.support import day, frame, records, collect_tuples

SERIES_DAY_KEYS = ["date", *SERIES_KEYS]


def overwrite_after(cutoff_date, date_column="date", **overrides):
    """Return a feed transform that overwrites values in rows dated after ``cutoff_date`` and shuffles all rows."""

    def transform(pdf):
        after_cutoff = pd.to_datetime(
            pdf[date_column], format="%Y-%m-%d", errors="coerce"
        ) > pd.Timestamp(cutoff_date)
        modified = pdf.assign(
            **{
                name: pdf[name].mask(after_cutoff, value)
                for name, value in overrides.items()
            }
        )
        return modified.sample(frac=1, random_state=0)

    return transform


def collect_results(spark, query, data_dirs, without):
    return [
        collect_tuples(query(spark, data_dir).drop(without)) for data_dir in data_dirs
    ]


@pytest.mark.parametrize("seed", range(6))
def test_least_absolute_error_matches_brute_force_optimum(spark, seed):
    rng = random.Random(seed)
    features = [
        (
            rng.randrange(7),
            promo := rng.randrange(2),
            promo if seed % 2 else rng.randrange(2),
        )
        for _ in range(5)
    ]
    outlier = 1e4 * (seed > 3)
    offset = 1e5 * (seed % 3)
    rows = [
        (
            *rng.choice(features),
            rng.choice([0, 3, outlier, rng.uniform(-2, 9)]) + offset,
        )
        for _ in range(18)
    ]
    x = np.array([(1, *row[:3]) for row in rows], float)
    y = np.array([row[3] for row in rows])
    candidate_fits = (
        np.linalg.lstsq(x[subset], y[subset], rcond=1e-9)[0]
        for subset in map(list, combinations(range(18), 4))
    )
    best_mae = min(
        np.abs(y - x @ coefficients).mean() for coefficients in candidate_fits
    )
    df = frame(spark, "a int, b int, c int, y double", [*rows, (1, 1, 1, None)])
    row_count, *coefficients, mae = fit_least_absolute_error(
        df, ["a", "b", "c"], "y"
    ).first()
    assert row_count == 18
    assert mae == pytest.approx(np.abs(y - x @ coefficients).mean())
    assert mae <= best_mae * 1.001 + 1e-6


def test_identical_profiles_share_a_cluster_regardless_of_partitioning(spark):
    rows = [
        (f"S{scale}", f"K{peak_day}", day(n), scale / 7 * (1 + (n == peak_day)))
        for scale, peak_day, n in product(range(1, 9), (1, 6), range(1, 8))
    ]
    df = frame(
        spark, "store_id string, sku_id string, date date, units_sold double", rows
    )
    repartitioned_dfs = (compute_weekday_profiles(df).repartition(n) for n in (1, 5))
    first, second = (
        collect_tuples(cluster_weekday_profiles(profiles), "sku_id", "cluster_no")
        for profiles in repartitioned_dfs
    )
    assert (
        first == second
        and len(set(first)) == len({cluster for _, cluster in first}) == 2
    )


def test_learned_forecast_ignores_held_out_sales(spark, awkward_dir, tmp_path):
    modified_dir = copy_feeds(
        awkward_dir,
        tmp_path,
        sales_daily=overwrite_after(day(DAYS - 28), units_sold="77"),
    )
    before, after = collect_results(
        spark,
        queries.learned_demand_forecast,
        [awkward_dir, modified_dir],
        without="units_sold",
    )
    assert before == after and all(0 <= row[-1] < np.inf for row in before)


def test_true_demand_estimate_ignores_held_out_labels(spark, awkward_dir, tmp_path):
    modified_dir = copy_feeds(
        awkward_dir,
        tmp_path,
        sales_daily=overwrite_after(day(DAYS - 28), true_demand_units="500"),
    )
    before, after = collect_results(
        spark,
        queries.true_demand_model,
        [awkward_dir, modified_dir],
        without="true_demand_units",
    )
    assert before == after != []


def test_stockout_probability_ignores_data_after_scoring_day(
    spark, awkward_dir, tmp_path
):
    scoring_day = day(DAYS + 2 - 7)

    def perturb_future_orders(pdf):
        future_duplicates = pdf.assign(row_no=-pdf.row_no, order_date=str(day(DAYS)))
        return pd.concat(
            [
                future_duplicates,
                overwrite_after(scoring_day, "order_date", order_qty="0")(pdf),
            ]
        )

    modified_dir = copy_feeds(
        awkward_dir,
        tmp_path,
        sales_daily=overwrite_after(scoring_day, units_sold="500"),
        inventory_daily=overwrite_after(scoring_day, on_hand_close="0"),
        purchase_orders=perturb_future_orders,
    )
    before, after = collect_results(
        spark,
        queries.stockout_probability_model,
        [awkward_dir, modified_dir],
        without="ran_out",
    )
    assert before == after != []


def test_models_handle_single_day_of_data(spark, tiny_dir):
    assert collect_tuples(
        queries.learned_demand_forecast(spark, tiny_dir), "forecast"
    ) == [(0,), (0,)]
    for query in (
        queries.true_demand_model,
        queries.stockout_probability_model,
        queries.weekday_shape_clusters,
    ):
        assert query(spark, tiny_dir).isEmpty()


def test_days_to_delivery_tracks_both_orders_placed_on_same_day(spark, tmp_path):
    orders = [
        (f"PO{due_day}", day(2), "S", "A", 5, None, day(due_day)) for due_day in (4, 20)
    ]
    inventory = [(day(n), "S", "A", 9) for n in (1, 12)]
    warehouse = Warehouse.open(
        spark, write_feeds(tmp_path, inventory_daily=inventory, purchase_orders=orders)
    )
    examples = build_examples_at_intervals(
        warehouse.stock, warehouse.sales_rows, warehouse.orders, day(5), spacing_days=1
    )
    assert [
        days for _, days in collect_tuples(examples, "date", "days_to_delivery")
    ] == [None, 2, 1, 16, 15]


def make_shapes_df(spark, *rare_profiles):
    flat_profiles = np.random.default_rng(0).dirichlet([5000] * 7, 3000).tolist()
    return frame(
        spark,
        "sku_id int, shape array<double>",
        enumerate([*rare_profiles, *flat_profiles]),
    )


def test_rare_profile_gets_own_cluster_with_small_coreset(spark, monkeypatch):
    monkeypatch.setattr(weekday_clusters, "CORESET_SIZE", 30)
    (_, rare_cluster), *other_assignments = collect_tuples(
        cluster_weekday_profiles(make_shapes_df(spark, [1.0] + [0.0] * 6), k=2),
        "sku_id",
        "cluster_no",
    )
    assert {cluster for _, cluster in other_assignments} == {3 - rare_cluster}


def test_fit_raises_convergence_error_after_max_passes(spark, monkeypatch):
    for module in (robust_regression, weekday_clusters):
        monkeypatch.setattr(module, "MAX_PASSES", 1)
    with pytest.raises(ConvergenceError):
        fit_least_absolute_error(
            frame(spark, "x int, y double", [(0, 5), (1, 9), (2, 11)]), ["x"], "y"
        )
    with pytest.raises(ConvergenceError):
        cluster_weekday_profiles(make_shapes_df(spark))
