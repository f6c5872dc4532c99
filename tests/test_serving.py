"""Tests for model serving: request scoring, prediction logging, monitoring and explanations."""

import math
from datetime import timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor

from meterline.jobs import monitoring, serving
from meterline.jobs.serving import (
    PredictionLog,
    process_requests,
    rejected_requests_table,
)
from meterline.ml import explain
from meterline.ml.boosting import Boosting, fit_boosted
from meterline.ml.features import DURATION_FEATURES, FeatureSpec
from meterline.ml.scoring import predict
from meterline.plans import inputs, models, streams
from meterline.plans import serving as serving_queries
from meterline.schemas import BRONZE_SCHEMA, PREDICTION_SCHEMA, REQUEST_SCHEMA
from meterline.sources import incremental, tables
from meterline.sources.database import JdbcDatabase, scratch_database
from meterline.sources.incremental import StagedChange
from meterline.streaming.requests import start_scoring_stream
from tests.support import (
    LandingZone,
    assert_same_rows,
    make_request_row,
    get_data_file_mtimes,
    create_df,
    make_bronze_row,
    to_records,
    list_scratch_entries,
    stop_at,
    utc,
    written_plans,
)

NOON = utc(2025, 4, 1, 12)
REQUEST_ROWS = [
    make_request_row(5, NOON + timedelta(days=1)),
    make_request_row(9, NOON, RatecodeID=77, pickuphour=-1, trip_distance=-1e300),
    make_request_row(7, NOON),
    make_request_row(8, NOON, fare_amount="12,5"),
]


@pytest.fixture
def outputs(tmp_path):
    return tmp_path / "log", tmp_path / "rejects"


@pytest.fixture(scope="module")
def expected_estimates(spark, small_data, model):
    valid_df = (
        serving_queries.request_validate(spark, small_data)
        .where("is_valid")
        .drop("bad_fields", "is_valid")
    )
    return to_records(predict(model, valid_df, "estimated_duration"))


def read_logged_ids(spark, path):
    return sorted(
        (row.id, row.request_id) for row in PredictionLog(spark, path).read().collect()
    )


def test_each_request_is_logged_once_in_arrival_order(spark, model, outputs):
    existing_df = create_df(
        spark,
        [
            dict(zip(PREDICTION_SCHEMA.names, (n, 5.0, 1.0, utc(2025, 1, 1))))
            for n in (40, 3)
        ],
        PREDICTION_SCHEMA,
    )
    for batch in (REQUEST_ROWS * 2, [], [*REQUEST_ROWS, make_request_row(1, NOON)]):
        PredictionLog(spark, outputs[0]).start_from(existing_df)
        process_requests(create_df(spark, batch, REQUEST_SCHEMA), model, *outputs)

    assert read_logged_ids(spark, outputs[0]) == [
        (3, None),
        (40, None),
        (41, 7),
        (42, 9),
        (43, 5),
        (44, 1),
    ]
    durations = {
        row.request_id: row.predicted_trip_duration
        for row in PredictionLog(spark, outputs[0]).read().collect()
    }
    assert durations[1] == durations[5] == durations[7]
    assert math.isfinite(durations[9])
    assert [
        (row.request_id, row.bad_fields)
        for row in rejected_requests_table(spark, outputs[1]).read().collect()
    ] == [(8, ["fare_amount"])]


def test_scoring_supports_standard_pipeline_with_mixed_case_inputs(
    spark, silver, tmp_path, outputs
):
    stages = [
        StringIndexer(inputCol="RatecodeID", outputCol="code", handleInvalid="keep"),
        VectorAssembler(
            inputCols=["fare_amount", "Airport_fee", "code"], outputCol="features"
        ),
        DecisionTreeRegressor(labelCol="trip_duration", maxDepth=1),
    ]
    mixed_case_df = silver.withColumnsRenamed(
        {"ratecodeid": "RatecodeID", "airport_fee": "Airport_fee"}
    )
    Pipeline(stages=stages).fit(mixed_case_df).save(str(tmp_path / "model"))
    assert (
        serving.score_requests(
            create_df(spark, REQUEST_ROWS, REQUEST_SCHEMA), tmp_path / "model", *outputs
        ).count()
        == 3
    )


def test_interrupted_append_recovers_with_same_ids(spark, model, outputs):
    with stop_at(StagedChange, "settle"):
        process_requests(
            create_df(spark, REQUEST_ROWS, REQUEST_SCHEMA), model, *outputs
        )
    (outputs[0] / min(get_data_file_mtimes(outputs[0]))).unlink()
    assert read_logged_ids(spark, outputs[0]) == [(3, 5)]
    process_requests(
        create_df(spark, [*REQUEST_ROWS, make_request_row(1, NOON)], REQUEST_SCHEMA),
        model,
        *outputs,
    )
    assert read_logged_ids(spark, outputs[0]) == [(1, 7), (2, 9), (3, 5), (4, 1)]


def test_stream_deduplicates_requests_across_restart(
    spark, model_path, tmp_path, outputs
):
    landing = LandingZone(tmp_path, REQUEST_SCHEMA)
    landing.deliver_with_restart(
        [REQUEST_ROWS[1:], REQUEST_ROWS],
        lambda feed: start_scoring_stream(spark, feed, model_path, *outputs),
    )
    assert read_logged_ids(spark, outputs[0]) == [(1, 7), (2, 9), (3, 5)]
    assert rejected_requests_table(spark, outputs[1]).read().count() == 1


def test_stream_compacts_small_output_files_after_interruption(
    spark, model_path, tmp_path, outputs, monkeypatch
):
    monkeypatch.setattr(incremental, "COMPACT_FROM_FILES", 1)
    landing = LandingZone(tmp_path, REQUEST_SCHEMA)
    for request_id in (1, 2):
        landing.land(
            [
                make_request_row(request_id, NOON),
                make_request_row(-request_id, NOON, fare_amount="12,5"),
            ]
        )
    with stop_at(incremental.ParquetTable, "replace_partitions"):
        start_scoring_stream(
            spark, landing.feed, model_path, *outputs
        ).awaitTermination()
    start_scoring_stream(spark, landing.feed, model_path, *outputs).awaitTermination()

    assert read_logged_ids(spark, outputs[0]) == [(1, 1), (2, 2)]
    assert sorted(
        row.request_id
        for row in rejected_requests_table(spark, outputs[1]).read().collect()
    ) == [-2, -1]
    assert [len(get_data_file_mtimes(output_dir)) for output_dir in outputs] == [1, 1]


def test_batch_scoring_matches_saved_model_predictions(
    spark, small_data, expected_estimates
):
    scored_df = serving_queries.eta_batch_score(spark, small_data)
    assert_same_rows(
        scored_df,
        ({**row, "model_version": serving.MODEL_VERSION} for row in expected_estimates),
    )
    ranks = scored_df.toPandas().rank()
    assert ranks.estimated_duration.corr(ranks.trip_distance) >= 0.7


def test_stream_scoring_matches_batch_scoring(spark, small_data, expected_estimates):
    results = to_records(streams.stream_eta_score(spark, small_data))
    assert len(results) == tables.read_requests(spark, small_data).distinct().count()
    predictions = {
        row["request_id"]: row["estimated_duration"]
        for row in results
        if row["status"] == "scored"
    }
    assert predictions == {
        row["request_id"]: row["estimated_duration"] for row in expected_estimates
    }


def test_log_append_preserves_existing_rows(spark, small_data, expected_estimates):
    log_df = serving_queries.prediction_log_append(spark, small_data)
    existing_df = tables.read_predictions(spark, small_data)
    assert_same_rows(log_df.where("request_id is null").drop("request_id"), existing_df)
    first_new_id = max(row.id for row in existing_df.collect()) + 1
    new_ids = sorted(row.id for row in log_df.dropna().collect())
    assert new_ids == list(range(first_new_id, first_new_id + len(expected_estimates)))


def test_segment_errors_match_brute_force(spark, small_data):
    trips_pdf = models.batch_predict(spark, small_data).toPandas()
    expected = [
        {
            "dimension": dimension,
            "category": int(category),
            "trips": len(segment),
            "avg_actual": segment.trip_duration.mean(),
            "avg_predicted": segment.estimated_duration.mean(),
            "mae": (segment.estimated_duration - segment.trip_duration).abs().mean(),
            "rmse": np.sqrt(
                ((segment.estimated_duration - segment.trip_duration) ** 2).mean()
            ),
        }
        for dimension in ("pulocationid", "ratecodeid", "pickuphour", "dayof_week")
        for category, segment in trips_pdf.groupby(dimension)
    ]
    assert_same_rows(models.error_by_segment(spark, small_data), expected)


def test_monitor_covers_all_loads_and_beats_the_baseline(
    spark, small_data, training_report
):
    daily_pdf = models.accuracy_monitor(spark, small_data).toPandas()
    assert daily_pdf.trips.sum() == inputs.get_silver_loads(spark, small_data).count()
    assert set(daily_pdf.holdout_mae) == {training_report.mae}
    assert (daily_pdf.mae * daily_pdf.trips).sum() <= (
        daily_pdf.baseline_mae * daily_pdf.trips
    ).sum() / 2


def test_monitor_flags_degraded_days_and_keeps_one_row_per_day(
    spark, model, model_path, silver, tmp_path
):
    features_df = silver.select(*DURATION_FEATURES.inputs, "tpep_pickup_datetime")
    *values, pickup, predicted_minutes = predict(model, features_df).first()
    bronze_features = {
        name: value
        for name, value in zip(DURATION_FEATURES.inputs, values)
        if name in BRONZE_SCHEMA.names
    }
    duration_by_day = {1: predicted_minutes, 2: predicted_minutes + 20}
    bronze_rows = [
        make_bronze_row(
            day=day, pickup=pickup, seconds=round(60 * minutes), **bronze_features
        )
        for day, minutes in duration_by_day.items()
    ]
    for rows in (bronze_rows, bronze_rows[1:]):
        history_df = monitoring.monitor_accuracy(
            create_df(spark, rows, BRONZE_SCHEMA), model_path, tmp_path
        )
    healthy_day, degraded_day = history_df.orderBy("load_date").collect()
    assert (healthy_day.degraded, degraded_day.degraded) == (False, True)
    assert (degraded_day.bias, degraded_day.mae) == pytest.approx((-20, 20), abs=0.02)


def test_contributions_sum_to_prediction(spark, small_data, expected_estimates):
    explanations_df = serving_queries.prediction_explanations(spark, small_data)
    assert_same_rows(explanations_df.select(*expected_estimates[0]), expected_estimates)
    explanations_pdf = explanations_df.toPandas()
    contributions = explanations_pdf[
        [f"{name}_contribution" for name in DURATION_FEATURES.inputs]
    ]
    np.testing.assert_allclose(
        explanations_pdf.base_value + contributions.sum(axis=1),
        explanations_pdf.estimated_duration,
        atol=1e-9,
    )


def test_contributions_are_shapley_values(spark):
    spec = FeatureSpec(["x", "z", "unused"], ["code"], "y")
    train_df = spark.range(210).selectExpr(
        "id % 7 * 1D as x",
        "id % 5 * 1D as z",
        "1D as unused",
        "int(id % 3) as code",
        "x * z + 4 * code * x as y",
    )
    model = fit_boosted(train_df, spec, Boosting(trees=2))
    nodes = {
        (node.tree, node.node): node
        for node in explain.tree_nodes(spark, model).collect()
    }
    feature_by_slot = explain.slot_features(model)

    def compute_expectation(vector, coalition, tree, node_id=0):
        node = nodes[tree, node_id]
        if node.left < 0:
            return node.value
        value = vector[node.slot]
        left_weight = nodes[tree, node.left].trips / node.trips
        if feature_by_slot[node.slot] in coalition:
            left_weight = (
                value in node.cut if node.on_indicator else value <= node.cut[0]
            )
        left, right = (
            compute_expectation(vector, coalition, tree, child)
            for child in (node.left, node.right)
        )
        return left_weight * left + (1 - left_weight) * right

    def compute_shapley_value(vector, feature):
        other_features = [other for other in spec.inputs if other != feature]
        return sum(
            weight
            * (
                compute_expectation(vector, {*coalition, feature}, tree)
                - compute_expectation(vector, coalition, tree)
            )
            / (4 * math.comb(3, size))
            for size in range(4)
            for coalition in combinations(other_features, size)
            for tree, weight in enumerate((1.0, 0.1))
        )

    input_df = train_df.where("z = 3").replace(2, 99, "code")
    vectors = [
        vector
        for (vector,) in model.transform(input_df)
        .select(vector_to_array("features"))
        .collect()
    ]
    explanations_pdf = explain.explain(model, input_df).toPandas()
    expected = [
        [compute_shapley_value(vector, name) for name in spec.inputs]
        for vector in vectors
    ]
    np.testing.assert_allclose(
        explanations_pdf[[f"{name}_contribution" for name in spec.inputs]],
        expected,
        atol=1e-9,
    )
    assert explanations_pdf.base_value[0] == pytest.approx(train_df.toPandas().y.mean())


def test_deep_model_contributions_sum_to_prediction(spark):
    spec = FeatureSpec(["x", "z"], ["code"], "y")
    train_df = spark.range(3000).selectExpr(
        "id % 31 * 1D as x",
        "id % 29 * 1D as z",
        "int(id % 3) as code",
        "x * z + code as y",
    )
    model = fit_boosted(train_df, spec, Boosting(trees=2, max_depth=10))
    assert model.stages[-1].trees[0].depth == 10
    explanations_pdf = explain.explain(model, train_df).toPandas()
    total = explanations_pdf.base_value + explanations_pdf.filter(
        like="_contribution"
    ).sum(axis=1)
    np.testing.assert_allclose(total, explanations_pdf.prediction, atol=1e-9)


def test_scoring_uses_three_writes_and_one_anti_join_and_cleans_up_scratch(
    spark, model, outputs
):
    process_requests(
        create_df(spark, REQUEST_ROWS[1:3], REQUEST_SCHEMA), model, *outputs
    )
    scratch_before = list_scratch_entries(spark)
    with written_plans() as plans:
        process_requests(
            create_df(spark, REQUEST_ROWS, REQUEST_SCHEMA), model, *outputs
        )
    assert sum("trip_distance" in plan for plan in plans) == 3
    assert (
        "".join(plans).count("LeftAnti") == 1
        and list_scratch_entries(spark) == scratch_before
    )


def test_predictions_are_written_to_database_exactly_once_after_interruption(
    spark, model_path, outputs
):
    database = scratch_database(spark)
    existing_row = dict(
        zip(PREDICTION_SCHEMA.names, (40, 0.1 + 0.2, 1.0, utc(2025, 3, 9, 2, 30, 0, 1)))
    )
    database.replace(
        create_df(spark, [existing_row], PREDICTION_SCHEMA), serving.LOG_TABLE
    )

    def score(requests):
        stored_df = serving.score_into_table(
            create_df(spark, requests, REQUEST_SCHEMA), model_path, *outputs, database
        )
        return to_records(stored_df.orderBy("id"))

    with stop_at(JdbcDatabase, "_execute"):
        score(REQUEST_ROWS[1:])
    stored_rows = score(REQUEST_ROWS)
    assert [row["id"] for row in stored_rows] == [40, 41, 42, 43] and stored_rows[
        0
    ] == existing_row
    assert_same_rows(
        stored_rows[1:],
        PredictionLog(spark, outputs[0]).read().select(*PREDICTION_SCHEMA.names),
    )
    assert score(REQUEST_ROWS) == stored_rows


def test_publish_query_continues_id_sequence_and_is_idempotent(
    spark, small_data, expected_estimates, monkeypatch
):
    monkeypatch.setenv("DATABASE_ADDRESS", scratch_database(spark).url)
    first_run, second_run = (
        to_records(
            serving_queries.prediction_log_publish(spark, small_data).orderBy("id")
        )
        for _ in range(2)
    )
    existing_rows = to_records(tables.read_predictions(spark, small_data).orderBy("id"))
    assert first_run == second_run and first_run[: len(existing_rows)] == existing_rows

    received_at_by_id = {
        row["request_id"]: row["received_at"]
        for row in to_records(tables.read_requests(spark, small_data))
    }
    sorted_estimates = sorted(
        expected_estimates,
        key=lambda row: (received_at_by_id[row["request_id"]], row["request_id"]),
    )
    appended = [
        (row["id"], row["predicted_trip_duration"])
        for row in first_run[len(existing_rows) :]
    ]
    assert appended == list(
        enumerate(
            (row["estimated_duration"] for row in sorted_estimates),
            existing_rows[-1]["id"] + 1,
        )
    )
