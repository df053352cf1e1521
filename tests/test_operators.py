"""Tests for the generic operators, checked against brute-force reference results."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stockflow.errors import ValidationError
from stockflow.operators import fortnights
from stockflow.operators.cleaning import (
    coerce_dates,
    coerce_numbers,
    dedup_by_key,
    normalize_ids,
)
from stockflow.operators.period import Period
from stockflow.operators.quantiles import Quantiles
from stockflow.operators.ranking import running_totals, top_n, top_n_per_group
from stockflow.operators.regression import fit_least_squares
from stockflow.operators.timelines import (
    Timelines,
    complete_daily_grid,
    flag_outliers_iqr,
)
from stockflow.operators.validation import profile_table, validate_table
from tests.brute_force import least_squares
from tests.support import assert_rows_equal, day, frame, records, collect_tuples


@pytest.fixture
def many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def make_timelines(spark, values):
    df = frame(
        spark,
        "key string, date date, x double",
        [("a", day(n), x) for n, x in enumerate(values, 1)],
    )
    return Timelines.from_rows(df, ["key"], Period(day(1), len(values)), x="sum(x)")


def test_cleaning_skips_missing_columns_and_accepts_typed_columns(spark):
    df = frame(
        spark,
        "id int, `unit price` double, sold date",
        [(7, float("nan"), day(1)), (None, 2.9, None)],
    )
    cleaned_df = (
        df.transform(normalize_ids, ["id", "absent"], null_token="?")
        .transform(coerce_numbers, ["unit price", "absent"], fill=0, as_int=True)
        .transform(coerce_dates, ["sold", "absent"])
    )
    assert collect_tuples(cleaned_df) == [("7", 0, day(1)), ("?", 2, None)]


def test_dedup_keeps_whole_rows_and_treats_null_keys_as_equal(spark):
    df = frame(
        spark,
        "n int, key string, x int",
        [(2, "a", 5), (1, "a", None), (3, None, 1), (4, None, None)],
    )
    assert collect_tuples(dedup_by_key(df, ["key"], "n")) == [
        (1, "a", None),
        (3, None, 1),
    ]
    keep_last_df = dedup_by_key(df, ["key"], "n", "last", copies=F.count("*"))
    assert collect_tuples(keep_last_df) == [(2, "a", 5, 2), (4, None, None, 2)]


def test_observed_period_ignores_invalid_dates(spark):
    dates_df = frame(
        spark, "date string", [("2024-01-09 ",), ("9999",), (None,), ("2024-01-02",)]
    )
    assert Period.observed(dates_df) == Period(day(2), 8)
    assert Period.observed(dates_df.where("date = '9999'")) is None


def test_daily_grid_covers_every_key_and_date(spark):
    rows = [
        ("a", day(2), 1.0),
        ("a", day(9), 2.0),
        (None, day(1), 3.0),
        ("b", None, 4.0),
    ]
    grid_df = complete_daily_grid(
        frame(spark, "key string, date date, x double", rows),
        ["key"],
        ["x"],
        Period(day(1), 2),
    )
    observed = {("a", 2): 1.0, (None, 1): 3.0}
    assert_rows_equal(
        grid_df,
        [
            (day(n), key, observed.get((key, n)))
            for key in ("a", "b", None)
            for n in (1, 2)
        ],
    )


def test_fortnights_merge_by_day_including_pre_epoch_dates(spark):
    def pack_rows(*rows):
        df = frame(
            spark,
            "key string, date date, x double",
            [(key, day(n), x) for key, n, x in rows],
        )
        return fortnights.pack(df, ["key"], x="sum(x)")

    left_df = pack_rows(("a", 1, 1), ("a", 1, 2), ("a", -20_000, 4))
    right_df = pack_rows(("a", 1, 5), ("a", 2, 6), ("b", 1, 7))
    merged_df = fortnights.merge(
        left_df, right_df, ["key"], x=lambda a, b: F.coalesce(a + b, a, b)
    )
    daily_df = fortnights.unpack(merged_df, ["key"], "x").dropna()
    assert collect_tuples(daily_df) == [
        (day(-20_000), "a", 4),
        (day(1), "a", 8),
        (day(1), "b", 7),
        (day(2), "a", 6),
    ]
    pre_epoch = Timelines.from_rows(
        daily_df, ["key"], Period(day(-20_001), 2), x="sum(x)"
    )
    assert collect_tuples(pre_epoch.frame) == [("a", [None, 4]), ("b", [None, None])]


@pytest.mark.parametrize(
    "start, days",
    [(1, 30), (5, 14), (-2, 6), (28, 5), (-9, 3), (40, 2), (-1, 40), (3, 0)],
)
def test_timelines_can_be_sliced_and_padded(spark, start, days):
    reindexed = make_timelines(spark, [float(n) for n in range(1, 31)]).over(
        Period(day(start), days)
    )
    assert_rows_equal(
        reindexed.daily_rows(),
        [
            (day(n), "a", n if 1 <= n <= 30 else None)
            for n in range(start, start + days)
        ],
    )


def test_only_values_strictly_outside_iqr_fences_are_outliers(spark):
    flagged_df = flag_outliers_iqr(
        make_timelines(spark, [1.0, 2.0, 3.0, 10.0, None]), "x"
    )
    assert collect_tuples(
        flagged_df.select("q1", "q3", "lower_fence", "upper_fence").distinct()
    ) == [(1.75, 4.75, -2.75, 9.25)]
    assert collect_tuples(flagged_df, "x", "outlier_flag") == [
        (1, False),
        (2, False),
        (3, False),
        (10, True),
        (None, False),
    ]


def test_top_n_overall_and_per_group(spark):
    df = frame(spark, "g string, x int", [("a", 1), ("a", 3), ("b", 3), ("a", 2)])
    assert collect_tuples(top_n(df, 2, [F.desc("x"), "g"])) == [
        (1, "a", 3),
        (2, "b", 3),
    ]
    assert collect_tuples(top_n_per_group(df, 2, ["g"], ["x"])) == [
        ("a", 1, 1),
        ("a", 2, 2),
        ("b", 3, 1),
    ]


@pytest.mark.parametrize("by", [[], ["g"]])
def test_running_totals_with_skewed_groups_and_many_ties(spark, many_partitions, by):
    rng = random.Random(5)
    rows = [
        (
            rng.choice(["hot", "hot", f"g{rng.randrange(40)}", "z"]),
            n,
            rng.choice([0, 0, 0, 7, n]),
        )
        for n in range(900)
    ]
    df = frame(spark, "g string, n int, x int", rows)
    totals_df = running_totals(
        df, [F.desc("x"), "n"], by, place=F.lit(1), so_far=F.col("x")
    )
    expected = pd.DataFrame(rows, columns=["g", "n", "x"]).sort_values(
        ["x", "n"], ascending=[False, True]
    )
    groups = expected.groupby(by or np.zeros(len(rows)))
    assert_rows_equal(
        totals_df,
        records(expected.assign(place=groups.cumcount() + 1, so_far=groups.x.cumsum())),
    )


@pytest.mark.parametrize("spread", [9, 1e-3], ids=["many slices", "few slices"])
def test_quantiles_are_exact(spark, many_partitions, spread):
    rng = random.Random(8)
    rows = [
        (rng.choice("aaabc"), rng.choice([None, 2.0, rng.gauss(2, spread)]))
        for _ in range(500)
    ]
    rows += [("d", 1.0), ("e", None)]
    pdf = pd.DataFrame(rows, columns=["g", "x"]).dropna()
    quantiles = Quantiles(frame(spark, "g string, x double", rows), "x")
    probabilities = [0, 0.1, 0.5, 0.85, 1]
    assert quantiles.overall(*probabilities) == pytest.approx(
        pdf.x.quantile(probabilities).tolist(), rel=1e-12
    )
    expected = pdf.groupby("g").x.quantile([0.2, 0.5]).unstack().reset_index()
    assert_rows_equal(
        quantiles.per_group(["g"], low=0.2, median=0.5), records(expected)
    )


def test_least_squares_returns_minimum_norm_slopes_at_every_rank(spark):
    rng = random.Random(4)
    designs = [
        lambda d, p, h: (d, p, h),
        lambda d, p, h: (d, p, p),
        lambda d, p, h: (d, p, 1 - p),
        lambda d, p, h: (d, 0, 3),
        lambda d, p, h: (5 * p + 2 * h, p, h),
        lambda d, p, h: (d, 2 * d, -d),
        lambda d, p, h: (4, 1, 0),
    ]

    def sample_observation(design):
        return *design(
            rng.randrange(7), rng.randrange(2), rng.randrange(2)
        ), rng.uniform(-3, 30)

    groups = {
        group: [sample_observation(designs[group % 7]) for _ in range(size)]
        for group, size in enumerate([1, 2, 3, 4, 5, 49, 170, 900] * 7)
    }
    rows = [(group, *row) for group, samples in groups.items() for row in samples]
    rows += [(0, 6, 1, 1, None), (-1, 6, 1, 1, None)]
    fits_df = fit_least_squares(
        frame(spark, "g int, a int, b int, c int, y double", rows),
        ["a", "b", "c"],
        "y",
        ["g"],
    )
    expected = [
        (
            group,
            len(samples),
            *least_squares(np.array(samples)[:, :3], np.array(samples)[:, 3]),
        )
        for group, samples in groups.items()
    ]
    assert_rows_equal(
        fits_df.selectExpr("g", "training_rows", "fit.*"),
        [*expected, (-1, 0, None, None, None, None)],
    )


def test_table_validation_and_profiling(spark):
    df = frame(spark, "a int, b string", [(1, None), (2, "x")])
    assert collect_tuples(profile_table(df)) == [
        ("a", "int", 2, 2),
        ("b", "string", 2, 1),
    ]
    validate_table(df, ["a"], "things")
    with pytest.raises(ValidationError, match="things lacks columns: c, d"):
        validate_table(df, ["a", "c", "d"], "things")
    with pytest.raises(ValidationError, match="things has no rows"):
        validate_table(df.limit(0), ["a"], "things")
