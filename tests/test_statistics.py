"""Tests for statistical operators against brute-force results, using multi-partition data."""

import math
import random
import statistics
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from meterline.operators import association, ordering, profiling, reports, trimming
from meterline.operators.joins import lookup_join
from meterline.operators.quantiles import (
    quantiles_by_bands,
    quantiles_from_counts,
    count_values,
)
from meterline.plans import inputs, profiles, quality
from meterline.plans import reports as report_queries
from meterline.schemas import DOUBLE, INT, PREDICTION_SCHEMA, TRIP_SCHEMA, build_schema
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    connect_duckdb,
    create_df,
    get_physical_plan,
    to_records,
    temporary_settings,
    trip,
    utc,
)

KEY_VALUE_SCHEMA = build_schema(key=INT, value=DOUBLE)
SPEED_INPUT_SCHEMA = build_schema(
    pickuphour=INT, trip_distance=DOUBLE, trip_duration=DOUBLE
)


@pytest.fixture
def many_ranges(spark):
    """Disable AQE partition coalescing so that small inputs follow the same code path as large tables."""
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        yield


def generate_skewed_pairs() -> list[dict]:
    rng = random.Random(1)
    rows = [
        {"key": rng.choice([1, 1, 1, 2, None]), "value": rng.gauss(0, 50)}
        for _ in range(700)
    ]
    rows += [{"key": 1, "value": 3.0}] * 400 + [
        {"key": 2, "value": value} for value in (INF, -INF, None, -0.0, 0.0)
    ]
    return [
        *rows,
        {"key": 3, "value": None},
        *({"key": 4, "value": float(n)} for n in range(1, 101)),
    ]


def create_df_from_columns(spark, **columns):
    rows = (dict(zip(columns, values)) for values in zip(*columns.values()))
    return create_df(spark, rows, build_schema(**dict.fromkeys(columns, DOUBLE)))


@pytest.mark.parametrize("few_values", [False, True])
def test_quantiles_match_nearest_rank_values(spark, many_ranges, few_values):
    rows = generate_skewed_pairs()
    percentiles = (0, 1, 7, 25, 50, 55, 99, 100)
    counts_df = count_values(create_df(spark, rows, KEY_VALUE_SCHEMA), ["key"], "value")
    actual_df = quantiles_from_counts(
        counts_df,
        ["key"],
        "value",
        {f"p{p}": p / 100 for p in percentiles},
        few_values=few_values,
    )

    def compute_expected_quantiles(key):
        values = sorted(
            row["value"]
            for row in rows
            if row["key"] == key and row["value"] is not None
        ) or [None]
        ranks = {
            p: max(1, math.ceil(Fraction(p, 100) * len(values))) for p in percentiles
        }
        return {"key": key, **{f"p{p}": values[rank - 1] for p, rank in ranks.items()}}

    assert_same_rows(actual_df, map(compute_expected_quantiles, (1, 2, 3, 4, None)))


def test_running_total_distributes_single_group_across_partitions(spark, many_ranges):
    df = spark.range(1000).selectExpr("id * 7919 % 1000 as place", "id % 5 as weight")
    totals_df = ordering.running_total(df, col("weight"), ["place"]).withColumn(
        "task", spark_partition_id()
    )
    actual = sorted(totals_df.collect())
    assert [row.running_total for row in actual] == list(
        accumulate(row.weight for row in actual)
    )
    assert {row.group_total for row in actual} == {2000}
    assert len({row.task for row in actual}) > 1


def test_row_numbers_are_consecutive(spark, many_ranges):
    df = spark.range(500).selectExpr("id % 3 as day", "-id as tie")
    numbered_rows = sorted(
        ordering.number_rows(df, ["day", "tie"], "serial", after=2**40).collect()
    )
    assert [row.serial for row in numbered_rows] == list(range(2**40 + 1, 2**40 + 501))


def test_quartiles_are_observed_finite_values(spark):
    df = create_df_from_columns(
        spark, x=[4.0, 1.0, 3.0, 2.0, NAN, INF, None], y=[NAN] * 7
    )
    for accuracy in (None, 10_000):
        actual = sorted(
            map(tuple, profiling.summarise_quantiles(df, accuracy=accuracy).collect())
        )
        assert actual == [("x", 4, 1.0, 1.0, 2.0, 3.0, 4.0), ("y", 0, *[None] * 5)]


def test_approximate_quartiles_are_within_rank_error_bound(spark):
    summary = profiling.summarise_quantiles(
        spark.range(1, 20_001, 1, 4), accuracy=200
    ).first()
    assert (summary.q25, summary.q50, summary.q75) == pytest.approx(
        (5_000, 10_000, 15_000), abs=20_000 / 200
    )


def test_approx_distinct_counts_are_within_tolerance(spark, medium_data):
    conn = connect_duckdb(medium_data)
    estimates = profiles.approx_distinct_profile(spark, medium_data).collect()
    assert [row.column_name for row in estimates] == TRIP_SCHEMA.names
    for name, non_null_count, estimate in estimates:
        [(expected_count, distinct_count)] = conn.sql(
            f"SELECT count({name}), count(DISTINCT {name}) FROM taxi_trips"
        ).fetchall()
        assert non_null_count == expected_count
        assert abs(estimate - distinct_count) <= max(2, 0.05 * distinct_count)


def test_approx_distinct_counts_nan_and_signed_zero_once(spark):
    df = create_df_from_columns(spark, x=[0.0, -0.0, NAN, -NAN, None], y=[None] * 5)
    assert list(map(tuple, profiling.approx_distinct(df).collect())) == [
        ("x", 4, 2),
        ("y", 0, 0),
    ]


def test_correlations_handle_large_offsets_and_constant_or_infinite_columns(spark):
    noise = np.random.default_rng(3).normal(size=(3, 300))
    valid_columns = {
        "a": np.sort(noise[0]) + 1e8,
        "b": noise[1] - np.sort(noise[0]),
        "c": noise[2] * 1e-6,
    }
    df = create_df_from_columns(
        spark, **valid_columns, flat=[0.1] * 300, endless=[INF, *range(299)]
    )
    with temporary_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        actual = {
            (a, b): r
            for a, b, r in association.compute_correlation_matrix(
                df, df.columns
            ).collect()
        }

    assert len(actual) == 25
    assert all(r == actual[b, a] for (a, b), r in actual.items())
    assert all(
        (r is None) == (a not in valid_columns or b not in valid_columns)
        for (a, b), r in actual.items()
    )
    assert [actual[name, name] for name in valid_columns] == [1.0] * 3
    matrix = [[actual[a, b] for b in valid_columns] for a in valid_columns]
    np.testing.assert_allclose(
        matrix, np.corrcoef(list(valid_columns.values())), atol=1e-7
    )


def test_target_ranking_breaks_ties_by_name_and_never_selects_undefined(spark):
    df = create_df_from_columns(
        spark,
        y=[1, 2, 4],
        up=[0.1, 0.2, 0.4],
        down=[-3, -6, -12],
        weak=[1, 3, 2],
        flat=[5] * 3,
        endless=[1, 2, INF],
    )
    ranking = (
        association.rank_by_target_correlation(df, df.columns[1:], "y", top=4)
        .orderBy("strength_rank")
        .collect()
    )
    assert [row.column_name for row in ranking] == [
        "down",
        "up",
        "weak",
        "endless",
        "flat",
    ]
    assert [row.selected for row in ranking] == [True, True, True, False, False]


def compute_expected_clipping(rows: list[dict], max_iterations: int = 20) -> list[dict]:
    results = []
    for hour in {row["pickuphour"] for row in rows}:
        speeds = [
            60 * row["trip_distance"] / row["trip_duration"]
            for row in rows
            if row["pickuphour"] == hour
        ]
        inliers, iterations = speeds, 0
        while iterations < max_iterations and len(set(inliers)) > 1:
            mean, stddev = statistics.fmean(inliers), statistics.stdev(inliers)
            next_inliers = [
                speed for speed in inliers if abs(speed - mean) <= 3 * stddev
            ]
            if next_inliers == inliers:
                break
            inliers, iterations = next_inliers, iterations + 1
        counts = {
            "pickuphour": hour,
            "trips": len(speeds),
            "kept_trips": len(inliers),
            "rounds": iterations,
        }
        results.append(
            {
                **counts,
                "min_speed": min(inliers),
                "mean_speed": statistics.fmean(inliers),
                "max_speed": max(inliers),
            }
        )
    return results


def test_speed_trimming_matches_brute_force(spark, medium_data):
    silver_rows = to_records(
        inputs.get_silver_trips(spark, medium_data).select(*SPEED_INPUT_SCHEMA.names)
    )
    assert_same_rows(
        quality.iterative_outlier_bounds(spark, medium_data),
        compute_expected_clipping(silver_rows),
    )


def test_speed_trimming_stops_at_max_iterations_and_handles_zero_variance(spark):
    distances_by_hour = {
        0: [1.0],
        1: [0.1] * 40,
        2: [0.1] * 40 + [150.0],
        23: [1.0, 2.0] * 20 + [3.0**n for n in range(2, 28)],
    }
    rows = [
        dict(zip(SPEED_INPUT_SCHEMA.names, (hour, distance, 7.0)))
        for hour, distances in distances_by_hour.items()
        for distance in distances
    ]
    expected = compute_expected_clipping(rows)
    assert max(row["rounds"] for row in expected) == 20
    assert_same_rows(
        trimming.trim_speeds(create_df(spark, rows, SPEED_INPUT_SCHEMA)), expected
    )
    assert (
        trimming.trim_speeds(create_df(spark, [], SPEED_INPUT_SCHEMA)).collect() == []
    )


@pytest.mark.parametrize(
    ("max_bytes", "strategy"), [(10_000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_threshold(spark, max_bytes, strategy):
    df = spark.range(100).selectExpr("id % 4 as key")
    lookup_df = spark.range(3).selectExpr("id as key", "'x' as text")
    joined_df = lookup_join(df, lookup_df, ["key"], max_bytes=max_bytes)
    assert strategy in get_physical_plan(joined_df)
    assert joined_df.count() == 75


def test_preview_sorts_nan_after_numbers_and_nulls_last(spark):
    trips_df = create_df(
        spark,
        [trip(trip_distance=miles) for miles in (None, NAN, INF, 1.0, 1.0)]
        + [trip(None, vendorid=0)],
    )
    preview_rows = ordering.preview(trips_df, 5, ["tpep_pickup_datetime"]).collect()
    assert [row.row_no for row in preview_rows] == [1, 2, 3, 4, 5]
    assert [str(row.trip_distance) for row in preview_rows] == [
        "1.0",
        "1.0",
        "inf",
        "nan",
        "None",
    ]


def test_log_summary_counts_invalid_predictions_as_implausible(spark):
    predictions = [(1.0, NAN), (1.1, INF), (1.1, 120.0), (1.1, 0.0), (1.1, 30.0)]
    log_rows = [
        dict(zip(PREDICTION_SCHEMA.names, (i, minutes, version, utc(2025, 1, 1))))
        for i, (version, minutes) in enumerate(predictions)
    ]
    summary = (
        reports.summarise_predictions(create_df(spark, log_rows, PREDICTION_SCHEMA))
        .drop("log_date")
        .collect()
    )
    assert sorted(map(tuple, summary)) == [
        (1.0, 1, None, None, None, 1),
        (1.1, 4, 50.0, 30.0, 120.0, 2),
    ]


def test_hourly_report_is_sorted_by_hour(silver):
    assert [
        row.pickuphour for row in reports.duration_by_hour(silver).collect()
    ] == list(range(24))


def test_sort_by_report_is_sorted_by_key(spark, small_data, many_ranges):
    keys = [
        row.payment_type for row in report_queries.sort_by(spark, small_data).collect()
    ]
    assert len(keys) > 2 and keys == sorted(keys)


EXTREME_COLUMNS = {
    "one_huge": [1.0, 2.0, 0.0, 1e200, 3.0, 1.5],
    "all_huge": [1.7e308, 1.1e308, 1.6e308, 1.2e308, 0.9e308, 1e308],
    "tiny": [0.0, 0.0, 3e-310, 1e-300, 4e-300, -2e-300],
    "across_units": [2.0**399, 2.0**401, -(2.0**400), 1.0, 2.0**398, 0.0],
    "usual": [3.0, 1.0, 4.0, 1.0, 5.0, 9.0],
}


def compute_exact_correlation(xs: list[float], ys: list[float]) -> float:
    centered_x, centered_y = (
        [Fraction(x) - sum(map(Fraction, values)) / len(values) for x in values]
        for values in (xs, ys)
    )
    comoment = sum(x * y for x, y in zip(centered_x, centered_y))
    return math.sqrt(
        comoment**2 / sum(x * x for x in centered_x) / sum(y * y for y in centered_y)
    ) * (1 if comoment > 0 else -1)


def test_describe_is_accurate_when_squares_overflow_or_underflow(spark):
    for row in profiling.describe(
        create_df_from_columns(spark, **EXTREME_COLUMNS)
    ).collect():
        values = EXTREME_COLUMNS[row.column_name]
        expected = statistics.mean(values), statistics.stdev(values)
        assert (row.mean_value, row.stddev_value) == pytest.approx(
            expected, rel=1e-12, abs=0
        )


def test_correlations_are_accurate_when_squares_overflow_or_underflow(spark):
    df = create_df_from_columns(spark, **EXTREME_COLUMNS).repartition(2)
    column_names = list(EXTREME_COLUMNS)
    expected = {
        (a, b): compute_exact_correlation(EXTREME_COLUMNS[a], EXTREME_COLUMNS[b])
        for a in column_names
        for b in column_names
    }
    with temporary_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 1}):
        matrix = association.compute_correlation_matrix(df, column_names).collect()
    assert {(a, b): value for a, b, value in matrix} == pytest.approx(
        expected, abs=1e-12
    )
    for label in ("usual", "one_huge"):
        correlations = dict(
            association.rank_by_target_correlation(df, column_names, label)[
                "column_name", "correlation"
            ].collect()
        )
        assert correlations == pytest.approx(
            {name: expected[name, label] for name in column_names}, abs=1e-12
        )


def test_banded_quantiles_match_quantiles_from_value_counts(spark, many_ranges):
    value_expr = "case when id % 50 = 0 then null when id % 7 = 0 then 0D else (id % 3 - 1) * exp(id % 997 / 40) end"
    df = spark.range(0, 9000, 1, 5).selectExpr(
        "nullif(id % 50 % 4, 3) as key", f"{value_expr} as value"
    )
    df = df.union(
        spark.createDataFrame([(9, None), (8, -1e308), (8, 1e308)], df.schema)
    )
    probabilities = {"least": 0, "p7": 0.07, "median": 0.5, "p95": 0.95, "greatest": 1}
    expected_df = quantiles_from_counts(
        count_values(df, ["key"], "value"), ["key"], "value", probabilities
    )
    assert_same_rows(
        quantiles_by_bands(df, ["key"], "value", probabilities, {}), expected_df
    )
