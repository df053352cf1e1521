"""Tests for scalar, array and aggregate functions against hand-computed values and NumPy."""

import random
from datetime import date
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stockflow.functions import accuracy, arrays, numeric, parsing
from stockflow.functions.columns import (
    date_literal,
    double_literal,
    lookup_value,
    quoted,
)
from stockflow.functions.normal import normal_quantile
from tests.support import frame

# Synthetic dirty and malformed inputs, mapped to their expected parsed values.
PARSING_CASES = {
    parsing.as_id: {
        " st042 ": "ST042",
        "st042": "ST042",
        "\t\N{NO-BREAK SPACE}a b\N{IDEOGRAPHIC SPACE}\n": "A B",
        "ab\N{NO-BREAK SPACE}": "AB",
        "straße": "STRASSE",
        "é": "É",
        " \t": "NAN",
        "": "NAN",
        None: "NAN",
    },
    parsing.as_label: {
        "HomeCare": "homecare",
        " Home \t Care ": "home_care",
        "CAFÉ": "café",
        " ": "",
        None: "unknown",
    },
    parsing.as_date: {
        "2024-02-29": date(2024, 2, 29),
        "\N{EM SPACE}2024-01-05\n": date(2024, 1, 5),
        **dict.fromkeys(
            [
                "2023-02-29",
                "2024-1-5",
                "14/03/2024",
                "2024",
                "2024-01-05T1",
                "0000-01-01",
                "",
                None,
            ]
        ),
    },
    parsing.as_number: {
        **dict.fromkeys(["12", "+12", "0012", "12.", "12e0", " 1.2E+1\t"], 12.0),
        ".5": 0.5,
        "-0": 0.0,
        "12345678901234567890": 1.2345678901234567e19,
        **dict.fromkeys(
            [
                "NaN",
                "inf",
                "7f",
                "5d",
                "1,250",
                "0x1p3",
                "1e999",
                "1e",
                ".",
                "１２",
                "1 2",
                "",
                None,
            ]
        ),
    },
    parsing.as_integer: {
        "1.9": 1,
        "-1.9": -1,
        "2147483647.5": 2147483647,
        "2147483648": None,
        "yes": None,
    },
}


def evaluate(spark, expr, data_type, values):
    return [
        row[0]
        for row in frame(spark, f"x {data_type}", [(value,) for value in values])
        .select(expr)
        .collect()
    ]


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def any_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


@pytest.mark.parametrize("rule", PARSING_CASES)
def test_parsers_return_expected_values_and_are_idempotent(spark, any_mode, rule):
    expected = list(PARSING_CASES[rule].values())
    assert evaluate(spark, rule("x"), "string", PARSING_CASES[rule]) == expected
    expected_strings = [None if value is None else str(value) for value in expected]
    assert evaluate(spark, rule("x"), "string", expected_strings) == expected


def test_parses_dates_with_custom_format(spark):
    parsed = evaluate(
        spark,
        parsing.as_date("x", "dd/MM/yyyy"),
        "string",
        [" 14/03/2024", "2024-03-14", "31/02/2024"],
    )
    assert parsed == [date(2024, 3, 14), None, None]


def test_handles_special_characters_and_edge_case_literals(spark):
    special_name = 'it\'s a \\ `"test"`.\n'
    literals = [
        double_literal(-1e-300),
        double_literal(None),
        date_literal(date(987, 6, 5)).cast("string"),
    ]
    df = spark.range(1).select(F.lit(special_name).alias(special_name))
    result = df.select(
        lookup_value(quoted(special_name), {"other": 1, special_name: 2}), *literals
    )
    assert tuple(result.first()) == (2, -1e-300, None, "0987-06-05")
    assert [dtype for _, dtype in result.dtypes[1:3]] == ["double", "double"]


def test_parsers_are_cached_by_column_name_and_accept_column_objects(spark):
    assert parsing.as_id("x") is parsing.as_id("x") is not parsing.as_id("x", "?")
    assert evaluate(spark, parsing.as_id(F.reverse("x")), "string", ["ab "]) == ["BA"]


def test_round_half_even_matches_numpy(spark):
    values = [n / 2000 for n in range(-3000, 3000)]
    assert (
        evaluate(spark, numeric.round_half_even("x"), "double", values)
        == np.round(values, 3).tolist()
    )


def test_integer_rounding_and_clamping(spark, any_mode):
    assert evaluate(
        spark, numeric.round_to_bigint("x"), "double", [2.5, 3.5, -0.4, 1e300, None]
    ) == [2, 4, 0, None, None]
    assert evaluate(
        spark, numeric.round_up("x"), "double", [2.0, 2.1, -2.9, 1e300]
    ) == [2, 3, -2, 1e300]
    assert evaluate(spark, numeric.zero_below("x"), "double", [-1.0, 2.0, None]) == [
        0,
        2,
        None,
    ]


def test_weighted_standard_deviation(spark):
    def compute_std_dev(*rows):
        df = frame(spark, "x double, copies bigint", rows)
        return df.agg(numeric.weighted_std_dev(F.col("x"), F.col("copies"))).first()[0]

    assert compute_std_dev((1.5, 3), (4, 2), (None, 9)) == pytest.approx(
        np.std([1.5, 1.5, 1.5, 4, 4], ddof=1)
    )
    assert compute_std_dev((1234567.891, 197), (1234567.891, 13)) == 0
    assert compute_std_dev((2, 1), (None, 9)) is compute_std_dev((None, 9)) is None


def test_normal_quantile(spark):
    probabilities = [1e-9, *(n / 1000 for n in range(1, 1000))]
    expected = [NormalDist().inv_cdf(p) for p in probabilities]
    assert evaluate(
        spark, normal_quantile("x"), "double", probabilities
    ) == pytest.approx(expected, rel=1e-14, abs=0)
    assert (
        evaluate(spark, normal_quantile("x"), "double", [0.0, 1.0, 95.0, None])
        == [None] * 4
    )


def test_accuracy_metrics(spark):
    df = frame(spark, "a double, f double", [(10, 8), (0, 1), (5, 5), (None, 99)])
    metrics = [
        metric(F.col("a"), F.col("f"))
        for metric in (accuracy.wape, accuracy.mape, accuracy.bias)
    ]
    assert tuple(df.select(*metrics).first()) == pytest.approx((0.2, 0.1, -1 / 15))
    assert tuple(df.where("a = 0").select(*metrics).first()) == (1, None, 1)
    assert tuple(df.limit(0).select(*metrics).first()) == (0, None, 0)


def test_array_statistics_match_pandas(spark):
    rng = random.Random(3)
    samples = [
        [
            rng.choice([None, 0.0, rng.uniform(-5, 50)])
            for _ in range(rng.randint(1, 12))
        ]
        for _ in range(200)
    ]
    exprs = [
        arrays.array_mean("x"),
        arrays.array_std_dev("x"),
        arrays.array_quantiles("x", 0.25, 0.75),
        arrays.carried_forward("x", -1),
        arrays.rolling_sums("x", F.lit(3)),
        arrays.sliding_sums("x", 7),
    ]
    for values, row in zip(
        samples,
        frame(spark, "x array<double>", zip(samples)).select(*exprs).collect(),
        strict=True,
    ):
        series = pd.Series(values, dtype=float)
        assert row[0] == pytest.approx(series.fillna(0).mean())
        assert row[1] == pytest.approx(np.nan_to_num(series.fillna(0).std()))
        np.testing.assert_allclose(
            np.array(row[2], float), series.quantile([0.25, 0.75])
        )
        assert row[3] == series.ffill().fillna(-1).tolist()
        assert row[4] == pytest.approx(
            series.fillna(0).rolling(3).sum().dropna().tolist(), abs=1e-9
        )
        assert row[5] == pytest.approx(
            series.fillna(0).rolling(7).sum().dropna().tolist(), abs=1e-9
        )


def test_finds_runs_of_consecutive_true_values(spark):
    flags = [[True, True, None, False, True], [False], [True], []]
    runs_per_row = evaluate(spark, arrays.find_true_runs("x"), "array<boolean>", flags)
    assert [list(map(tuple, runs)) for runs in runs_per_row] == [
        [(0, 1), (4, 4)],
        [],
        [(0, 0)],
        [],
    ]
