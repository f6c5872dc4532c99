"""Tests for training, evaluating and saving the trip duration model."""

import math
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql.functions import col, expr, lit, spark_partition_id, when

from meterline.jobs import refresh, training
from meterline.ml.boosting import Boosting, fit_boosted, staged_rmse
from meterline.ml.features import DURATION_FEATURES, FeatureSpec, select_features
from meterline.ml.forecast import forecast_traffic
from meterline.ml.importance import with_permuted_features
from meterline.ml.intervals import calibrate
from meterline.ml.metrics import regression_metrics
from meterline.ml.scoring import predict
from meterline.ml.selection import compare_models
from meterline.ml.splitting import materialize_split
from meterline.operators.cleaning import clean_trips
from meterline.plans import inputs, models, profiles
from meterline.sources import tables
from meterline.sources.models import load_metrics, load_model, save_model
from tests.support import INF, assert_same_rows, create_df, stop_at, trip, write_file

FAST_BOOSTING_PARAMS = Boosting(trees=3)
TOY_FEATURE_SPEC = FeatureSpec(numeric=["x", "z"], categorical=["code"], label="y")


def create_toy_df(spark):
    return spark.range(0, 600, 1, 2).selectExpr(
        "id % 50 / 3 as x",
        "id % 3 * 1.5D as z",
        "int(id % 4) as code",
        "x * x + 9 * z * code + sin(id) as y",
    )


def make_constant_model(minutes: int) -> PipelineModel:
    return PipelineModel(
        [SQLTransformer(statement=f"SELECT *, {minutes} AS prediction FROM __THIS__")]
    )


def assert_valid_report(report, silver_count):
    assert report.silver_rows == report.train_rows + report.test_rows == silver_count
    assert abs(report.test_rows - 0.2 * silver_count) <= 2 * math.sqrt(silver_count)
    assert 0 < report.mae <= report.rmse
    assert report.r2 >= 0.7


def compute_holdout_relative_mae(scored_pdf) -> float:
    """Return the holdout MAE divided by the MAE of a baseline that predicts the training mean."""
    train_pdf, test_pdf = (
        scored_pdf[scored_pdf.split == split_name] for split_name in ("train", "test")
    )
    baseline_mae = (
        (test_pdf.trip_duration - train_pdf.trip_duration.mean()).abs().mean()
    )
    return (test_pdf.trip_duration - test_pdf.prediction).abs().mean() / baseline_mae


def test_default_model_is_accurate_and_saved_with_its_metrics(
    spark, silver, training_report, model_path, model
):
    assert_valid_report(training_report, silver.count())
    durations = silver.toPandas().trip_duration
    assert training_report.mae <= 0.4 * (durations - durations.mean()).abs().mean()
    booster = model.stages[-1]
    assert (booster.getNumTrees, booster.getMaxDepth(), booster.getStepSize()) == (
        50,
        5,
        0.1,
    )
    assert tuple(load_metrics(spark, model_path).first()) == pytest.approx(
        (*training_report, durations.mean())
    )


def test_cached_model_is_invalidated_when_trip_data_changes(spark, tmp_path):
    trips_dir = Path(tables.path(tmp_path, tables.TRIPS))
    write_file(trips_dir / "a.parquet", [trip()])
    original_path = inputs.get_model_path(spark, tmp_path)
    assert inputs.get_model_path(spark, tmp_path) == original_path
    write_file(trips_dir / "b.parquet", [trip()])
    assert inputs.get_model_path(spark, tmp_path) != original_path


def test_boosting_on_aggregated_bins_matches_row_level_boosting(spark):
    df = create_toy_df(spark)
    model = fit_boosted(df, TOY_FEATURE_SPEC, Boosting(trees=4, max_depth=3, bins=8))
    binner, *encoder_stages, _ = model.stages
    binned_df = binner.transform(df).withMetadata("x_bin", {}).withMetadata("z_bin", {})
    encoded_df = PipelineModel(encoder_stages).transform(binned_df)
    reference_model = GBTRegressor(labelCol="y", maxIter=4, maxDepth=3, maxBins=8).fit(
        encoded_df
    )

    assert encoded_df.select("x_bin", "z_bin", "code").distinct().count() < 100
    assert_same_rows(
        predict(model, df),
        reference_model.transform(encoded_df).select(*df.columns, "prediction"),
    )
    assert staged_rmse(model, df, TOY_FEATURE_SPEC) == pytest.approx(
        np.sqrt(reference_model.evaluateEachIteration(encoded_df, "squared"))
    )


def test_fit_accepts_constant_infinite_features_and_rejects_empty_input(spark):
    df = (
        spark.range(4)
        .toDF("y")
        .withColumns({"x": lit(INF), "z": lit(-INF), "code": lit(1)})
    )
    model = fit_boosted(df, TOY_FEATURE_SPEC, Boosting(trees=2))
    assert {
        row.prediction for row in predict(model, create_toy_df(spark)).collect()
    } == {1.5}
    with pytest.raises(ValueError, match="no rows"):
        fit_boosted(df.where("y < 0"), TOY_FEATURE_SPEC)


def test_metrics_match_spark_regression_evaluator(model, silver):
    scored_df = predict(model, silver)
    metrics = regression_metrics(scored_df).first()
    for name in ("rmse", "mae", "r2"):
        evaluator = RegressionEvaluator(labelCol="trip_duration", metricName=name)
        assert metrics[name] == pytest.approx(evaluator.evaluate(scored_df))
    assert (
        regression_metrics(
            scored_df.withColumn("trip_duration", lit(0.1)).repartition(3)
        )
        .first()
        .r2
        is None
    )


def test_save_overwrites_model_for_both_loaders_without_accumulating_files(
    spark, tmp_path
):
    path, file_counts = str(tmp_path / "model"), set()
    make_constant_model(1).save(path)
    for minutes in (2, 3, 4):
        save_model(spark, make_constant_model(minutes), path)
        for loaded_model in (PipelineModel.load(path), load_model(spark, path)):
            assert predict(loaded_model, spark.range(1)).first().prediction == minutes
        file_counts.add(len(list(tmp_path.rglob("*"))))
    assert len(file_counts) == 1


def test_interrupted_save_leaves_last_complete_model_loadable(
    spark, tmp_path, monkeypatch
):
    path = tmp_path / "model"

    def get_served_prediction() -> int:
        return predict(load_model(spark, path), spark.range(1)).first().prediction

    def run_interrupted_save(minutes: int, complete_writes: int) -> None:
        """Fail the save after `complete_writes` directories are fully written, leaving the next without its stages."""
        write_outcomes = iter([True] * complete_writes + [False])

        def fake_write_metrics(_metrics_df, metrics_dir):
            if not next(write_outcomes):
                Path(metrics_dir).with_name("stages").rename(metrics_dir)
                raise RuntimeError("stopped here")

        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="stopped here"
        ):
            patch.setattr("meterline.sources.models.write_parquet", fake_write_metrics)
            save_model(spark, make_constant_model(minutes), path, spark.range(1))

    run_interrupted_save(1, complete_writes=0)
    with pytest.raises(FileNotFoundError):
        get_served_prediction()
    save_model(spark, make_constant_model(2), path)
    for minutes, complete_writes, expected in [(3, 0, 2), (4, 1, 4), (5, 0, 4)]:
        run_interrupted_save(minutes, complete_writes)
        assert get_served_prediction() == expected
    save_model(spark, make_constant_model(6), path)
    assert get_served_prediction() == 6


def test_save_refuses_to_overwrite_non_model_directory(spark, tmp_path):
    write_file(tmp_path / "silver" / "a.parquet", [trip()])
    with pytest.raises(ValueError, match="not a model folder"):
        save_model(spark, make_constant_model(1), tmp_path)


def test_served_predictions_match_fitted_model_for_each_release(spark, small_data):
    scored_pdf = models.model_release(
        spark, small_data, FAST_BOOSTING_PARAMS
    ).toPandas()
    assert (
        scored_pdf.fitted_estimate.equals(scored_pdf.served_estimate)
        and np.isfinite(scored_pdf.served_estimate).all()
    )
    releases_pdf = scored_pdf.pivot(
        index="request_id", columns="release_no", values="served_estimate"
    )
    assert len(releases_pdf) == inputs.get_valid_requests(spark, small_data).count()
    assert (releases_pdf[1] != releases_pdf[2]).mean() > 0.9


def test_training_with_custom_hyperparameters_does_not_replace_serving_model(
    spark, small_data, model_path
):
    models.duration_model_train(spark, small_data, Boosting(trees=1))
    assert load_model(spark, model_path).stages[-1].getNumTrees == 50


def test_save_load_roundtrip_preserves_predictions(spark, small_data):
    scored_pdf = models.model_roundtrip(
        spark, small_data, FAST_BOOSTING_PARAMS
    ).toPandas()
    assert len(scored_pdf) == inputs.get_silver_loads(spark, small_data).count()
    assert np.isfinite(scored_pdf.prediction_before).all()
    assert scored_pdf.prediction_before.equals(scored_pdf.prediction_after)


def test_interrupted_refresh_produces_consistent_layers_on_retry(
    spark, small_data, silver, tmp_path
):
    raw_path = tables.path(small_data, tables.TRIPS)
    with stop_at(training, "train"):
        refresh.refresh_all(spark, raw_path, tmp_path, FAST_BOOSTING_PARAMS)
    report = refresh.refresh_all(
        spark, raw_path, tmp_path, FAST_BOOSTING_PARAMS
    ).first()
    assert (
        report.raw_rows == report.bronze_rows == tables.trips(spark, small_data).count()
    )
    assert_valid_report(report, silver.count())
    assert load_metrics(spark, tmp_path / "model").first().rmse == report.rmse


def test_explore_and_train_selects_six_most_correlated_features(
    spark, small_data, silver
):
    report = models.explore_and_train(spark, small_data, FAST_BOOSTING_PARAMS).first()
    ranking = (
        profiles.target_correlation(spark, small_data)
        .orderBy("strength_rank")
        .collect()
    )
    assert report.numeric_features == [row.column_name for row in ranking[:6]]
    assert_valid_report(report, silver.count())


def test_holdout_predict_scores_every_trip_and_beats_mean_baseline(
    spark, small_data, silver
):
    scored_df = models.holdout_predict(spark, small_data, FAST_BOOSTING_PARAMS)
    assert_same_rows(scored_df.drop("split", "prediction"), select_features(silver))
    assert compute_holdout_relative_mae(scored_df.toPandas()) <= 0.4


def test_pretrip_model_scores_unseen_zones_without_amount_columns(
    spark, silver, tmp_path
):
    scored_df = training.train_pretrip(silver, tmp_path, Boosting(trees=8))
    assert compute_holdout_relative_mae(scored_df.toPandas()) <= 0.5
    unseen_categories = {"pulocationid": lit(-7), "ratecodeid": lit(88)}
    unseen_df = scored_df.drop("prediction", "trip_duration").withColumns(
        unseen_categories
    )
    assert np.isfinite(
        predict(load_model(spark, tmp_path), unseen_df).toPandas().prediction
    ).all()


def test_prediction_intervals_cover_90_percent_of_holdout(spark, medium_data):
    scored_pdf = models.eta_intervals(
        spark, medium_data, FAST_BOOSTING_PARAMS
    ).toPandas()
    test_pdf = scored_pdf[scored_pdf.split == "test"]
    assert set(scored_pdf.split) == {"train", "test"}
    assert scored_pdf.prediction.between(
        scored_pdf.lower_bound, scored_pdf.upper_bound
    ).all()
    assert test_pdf.trip_duration.between(
        test_pdf.lower_bound, test_pdf.upper_bound
    ).mean() == pytest.approx(0.9, abs=0.025)
    assert (scored_pdf.upper_bound - scored_pdf.lower_bound).mean() <= np.ptp(
        scored_pdf.trip_duration.quantile([0.05, 0.95])
    ) / 2


@pytest.mark.parametrize("copied_minutes", [3.01, 7.3, 12.97])
def test_prediction_intervals_maintain_coverage_with_one_third_duplicates(
    spark, copied_minutes
):
    df = spark.range(3_000).selectExpr(
        f"if(id < 2000, 3 + id / 200, {copied_minutes}D) as trip_duration"
    )
    model = make_constant_model(7)
    intervals_df = calibrate(model, df).transform(predict(model, df))
    covered_count = intervals_df.where(
        "trip_duration between lower_bound and upper_bound"
    ).count()
    assert covered_count / 3_000 == pytest.approx(0.9, abs=0.005)


def test_training_rmse_decreases_with_each_tree(spark, small_data):
    curve_pdf = models.boosting_curve(
        spark, small_data, FAST_BOOSTING_PARAMS
    ).toPandas()
    assert list(curve_pdf.trees) == [1, 2, 3]
    assert (curve_pdf.train_rmse.diff().dropna() < 0).all()
    assert list(curve_pdf.index[curve_pdf.is_best]) == [curve_pdf.test_rmse.idxmin()]


def test_tree_summaries_follow_boosting_order(spark, small_data):
    first_tree, *residual_trees = (
        models.gbt_regression(spark, small_data, FAST_BOOSTING_PARAMS)
        .orderBy("tree_no")
        .collect()
    )
    assert (first_tree.weight, [tree.weight for tree in residual_trees]) == (
        1.0,
        [0.1, 0.1],
    )
    assert first_tree.first_split in ("fare_amount", "total_amount", "trip_distance")
    assert 0 < first_tree.min_minutes < first_tree.max_minutes <= 120
    assert all(
        tree.leaves <= 32 and tree.min_minutes < 0 < tree.max_minutes
        for tree in residual_trees
    )


def test_all_models_beat_mean_baseline_on_same_holdout(spark, small_data):
    results_pdf = (
        models.model_comparison(spark, small_data, FAST_BOOSTING_PARAMS)
        .toPandas()
        .set_index("model_name")
    )
    assert list(results_pdf.index) == ["mean", "linear", "forest", "boosted"]
    assert results_pdf.test_rows.nunique() == 1
    assert results_pdf.r2["mean"] <= 0 and results_pdf.r2["boosted"] >= 0.7
    assert results_pdf.mae.idxmax() == "mean"


def test_compare_models_handles_infinite_feature_values(spark):
    df = create_toy_df(spark).withColumn(
        "z", when(col("x") == 1, INF).otherwise(col("z"))
    )
    results_pdf = compare_models(
        materialize_split(df), TOY_FEATURE_SPEC, Boosting(trees=1)
    ).toPandas()
    assert np.isfinite(results_pdf.rmse).all()


def test_random_forest_fits_full_training_set_with_bounded_partition_sizes(
    spark, monkeypatch
):
    def spy_on_fit(estimator, df, original_fit=RandomForestRegressor.fit):
        partition_sizes.extend(
            size for _, size in df.groupBy(spark_partition_id()).count().collect()
        )
        return original_fit(estimator, df)

    partition_sizes = []
    split = materialize_split(create_toy_df(spark))
    monkeypatch.setattr(RandomForestRegressor, "fit", spy_on_fit)
    monkeypatch.setattr("meterline.ml.selection._FOREST_ROWS_PER_TASK", 50)
    assert compare_models(split, TOY_FEATURE_SPEC, Boosting(trees=1)).count() == 4
    assert sum(partition_sizes) == split.train.count()
    assert max(partition_sizes) <= 75


def test_tuning_evaluates_out_of_fold_predictions(spark, tmp_path):
    df = create_toy_df(spark)
    trials = training.tune(
        df, tmp_path, depths=(0, 2), tree_counts=(1, 2), folds=2, spec=TOY_FEATURE_SPEC
    ).collect()
    assert [(row.max_depth, row.trees, row.selected) for row in trials] == [
        (0, 1, False),
        (0, 2, False),
        (2, 1, False),
        (2, 2, True),
    ]
    assert [row.test_rmse for row in trials] == [
        None,
        None,
        None,
        load_metrics(spark, tmp_path).first().rmse,
    ]

    # A depth-0 tree has no splits, so it predicts the mean label of its training data.
    splits_pdf = materialize_split(
        df, {"a": 0.4, "b": 0.4, "test": 0.2}
    ).rows.toPandas()
    fold_a, fold_b = (splits_pdf.y[splits_pdf.split == name] for name in "ab")
    expected = [
        np.sqrt(np.mean((y_val - y_train.mean()) ** 2))
        for y_val, y_train in ((fold_a, fold_b), (fold_b, fold_a))
    ]
    assert trials[0].fold_rmse == pytest.approx(expected)
    assert trials[0].cv_rmse == pytest.approx(np.mean(expected))


def test_backtest_trains_on_prior_months_and_skips_months_without_train_or_test_data(
    spark, small_data, silver
):
    months = [date(2000, 1, 1), date(2025, 3, 1), date(2025, 8, 1)]
    [result] = models.temporal_backtest(
        spark, small_data, FAST_BOOSTING_PARAMS, months
    ).collect()
    durations = (
        silver.toPandas().set_index("tpep_pickup_datetime").sort_index().trip_duration
    )
    y_train = durations[:"2025-02"]
    y_test = durations["2025-03"]
    assert (result.test_month, result.train_rows, result.test_rows) == (
        date(2025, 3, 1),
        len(y_train),
        len(y_test),
    )
    assert result.baseline_mae == pytest.approx((y_test - y_train.mean()).abs().mean())
    assert result.mae <= 0.4 * result.baseline_mae


def test_feature_permutation_preserves_values_and_randomizes_order(spark):
    permuted_df = with_permuted_features(
        spark.range(0, 5_000, 1, 4), FeatureSpec(["id"], []), seed=1
    )
    pairs_pdf = permuted_df.selectExpr("id", "donor.id as donor").toPandas()
    assert sorted(pairs_pdf.donor) == list(range(5_000))
    assert abs(pairs_pdf.id.corr(pairs_pdf.donor)) < 0.05


def test_feature_importance_ranks_price_or_distance_first(spark, small_data):
    ranking = (
        models.feature_importance(spark, small_data, FAST_BOOSTING_PARAMS)
        .orderBy("importance_rank")
        .collect()
    )
    assert sorted(row.feature for row in ranking) == sorted(DURATION_FEATURES.inputs)
    assert ranking[0].feature in ("fare_amount", "total_amount", "trip_distance")
    assert ranking[0].importance > ranking[0].base_rmse / 2


@pytest.mark.parametrize(
    ("cutoff", "winner"),
    [(datetime(2025, 3, 1), "retrained"), (datetime(2100, 1, 1), "current")],
)
def test_retrained_model_is_promoted_only_if_more_accurate(
    spark, silver, tmp_path, cutoff, winner
):
    drifted_df = silver.withColumn("trip_duration", col("trip_duration") * 2)
    results = training.retrain_and_promote(
        silver, drifted_df, cutoff, tmp_path, settings=Boosting(trees=1)
    ).collect()
    train_count = (silver.toPandas().tpep_pickup_datetime < cutoff).sum()
    test_count = silver.count() - train_count
    assert [(row.train_rows, row.test_rows) for row in results] == [
        (train_count, test_count),
        (2 * train_count, test_count),
    ]
    [serving_row] = (row for row in results if row.serving)
    assert serving_row.candidate == winner
    assert load_metrics(spark, tmp_path).first().train_rows == serving_row.train_rows


def test_refresh_query_reports_row_counts_per_layer(spark, small_data, silver):
    report = models.medallion_refresh(spark, small_data, FAST_BOOSTING_PARAMS).first()
    assert (
        report.raw_rows == report.bronze_rows == tables.trips(spark, small_data).count()
    )
    assert_valid_report(report, silver.count())


def test_tuning_query_selects_hyperparameters_with_lowest_cv_rmse(spark, small_data):
    trials_pdf = models.model_tuning(spark, small_data, tree_counts=(1, 2)).toPandas()
    assert list(zip(trials_pdf.max_depth, trials_pdf.trees)) == [
        (3, 1),
        (3, 2),
        (5, 1),
        (5, 2),
    ]
    assert (
        list(trials_pdf.index[trials_pdf.selected])
        == list(trials_pdf.test_rmse.dropna().index)
        == [trials_pdf.cv_rmse.idxmin()]
    )


def test_promotion_query_serves_candidate_with_lowest_rmse(spark, small_data):
    results_pdf = (
        models.model_promotion(spark, small_data, FAST_BOOSTING_PARAMS)
        .toPandas()
        .set_index("candidate")
    )
    assert (
        results_pdf.train_rows["retrained"] > results_pdf.train_rows["current"]
        and results_pdf.test_rows.nunique() == 1
    )
    assert list(results_pdf.index[results_pdf.serving]) == [results_pdf.rmse.idxmin()]


def test_pretrip_query_scores_every_trip_with_high_cardinality_zones(spark, tmp_path):
    trips = [
        trip(pulocationid=n, trip_distance=1.0 + n % 9, seconds=300 * (1 + n % 9))
        for n in range(10_050)
    ]
    write_file(Path(tables.path(tmp_path, tables.TRIPS)), trips)
    scored_pdf = models.pretrip_model(
        spark, str(tmp_path), FAST_BOOSTING_PARAMS
    ).toPandas()
    assert (
        len(scored_pdf) == len(trips)
        and compute_holdout_relative_mae(scored_pdf) <= 0.1
    )


def test_traffic_forecast_beats_per_zone_mean_baseline(spark, large_data):
    hourly_pdf = models.traffic_forecast(spark, large_data).toPandas()
    by_zone = hourly_pdf.groupby("pulocationid")
    assert set(by_zone.size()) == {
        168
    } and hourly_pdf.forecast_trips.sum() == pytest.approx(
        hourly_pdf.trips.sum(), rel=0.3
    )
    assert ((hourly_pdf.forecast_trips - hourly_pdf.trips) ** 2).sum() <= 0.8 * (
        by_zone.trips.var(ddof=0) * 168
    ).sum()

    history_by_zone = (
        inputs.get_silver_trips(spark, large_data)
        .where("tpep_pickup_datetime < '2025-03-25'")
        .groupBy("pulocationid")
    )
    baseline_speed = hourly_pdf.pulocationid.map(
        dict(
            history_by_zone.agg(
                expr("60 * sum(trip_distance) / sum(trip_duration)")
            ).collect()
        )
    )
    forecast_error, baseline_error = (
        (hourly_pdf.trips * (speed - hourly_pdf.speed_mph).abs()).sum()
        for speed in (hourly_pdf.forecast_speed, baseline_speed)
    )
    assert forecast_error <= 0.9 * baseline_error


def test_traffic_forecast_does_not_leak_data_at_or_after_cutoff(spark):
    cutoff = datetime(2025, 3, 9, 1)
    past_trips = [
        trip(datetime(2025, 3, 2, 2, 30)),
        trip(datetime(2025, 3, 9, 0, 59, 59, 999_999), pulocationid=11),
    ]
    future_trips = [
        trip(datetime(2025, 3, 9, 2, 30), seconds=300),
        trip(cutoff, pulocationid=12),
    ]
    future_trips.append(trip(datetime(2025, 3, 16, 1)))
    past_only_df, full_df = (
        forecast_traffic(clean_trips(create_df(spark, rows)), cutoff)
        for rows in (past_trips, past_trips + future_trips)
    )
    assert_same_rows(
        past_only_df.drop("trips", "speed_mph"), full_df.drop("trips", "speed_mph")
    )
    [observed_row] = full_df.where("trips > 0").collect()
    # Expect a forecast of 0.5 trips: the zone had one trip in the prior week, and this hour had half of all city trips.
    assert observed_row[:2] == (10, datetime(2025, 3, 9, 2)) and observed_row[
        2:
    ] == pytest.approx((1, 24, 0.5, 12))
    assert forecast_traffic(
        clean_trips(create_df(spark, future_trips)), cutoff
    ).isEmpty()
