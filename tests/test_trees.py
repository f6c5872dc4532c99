"""Fitting and scoring on blocks of codes, against Spark ML's own row by row fit and scoring."""

from unittest import mock

import pytest
from pyspark.errors import PythonException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql.functions import col, lit, nullif

from meterline.jobs.serving import PredictionLog
from meterline.ml import block_boosting, boosting
from meterline.ml.boosting import Boosting, fit_boosted, staged_rmse
from meterline.ml.explain import tree_nodes
from meterline.ml.features import FeatureSpec
from meterline.ml.scoring import predict
from tests.support import assert_same_rows, written_plans

FEATURE_SPEC = FeatureSpec(numeric=["x", "z"], categorical=["code", "zone"], label="y")


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(0, 4000, 1, 2).selectExpr(
        "pmod(hash(id, 1), 500) / 30 as x",
        "pmod(hash(id, 2), 3) * 1.5D as z",
        "nullif(pmod(hash(id, 3), 5), 4) as code",
        "pmod(hash(id, 4), 300) as zone",
        "x * x / 4 + 9 * z * nvl(code, -1) + if(zone = 7, 90, 0) + sin(id) as y",
    )


def fit_on_blocks(rows, spec, settings):
    """Fit as on a large table: in several tasks with several blocks each, and with no row by row fit."""
    with (
        mock.patch.multiple(
            boosting, BLOCKS_FROM_CELLS=1, _CELLS_PER_TASK=(2000, 2000)
        ),
        mock.patch.object(block_boosting, "_BLOCK_CELLS", 700),
        mock.patch.object(
            GBTRegressor, "fit", side_effect=AssertionError("fitted row by row")
        ),
    ):
        return fit_boosted(rows, spec, settings)


def assert_predictions_match_spark(model, rows):
    assert_same_rows(
        predict(model, rows), model.transform(rows).select(*rows.columns, "prediction")
    )


def test_blocks_give_the_trees_of_spark_ml_as_a_standard_model(spark, rows, tmp_path):
    settings = Boosting(trees=7, max_depth=3)
    expected = fit_boosted(rows, FEATURE_SPEC, settings)
    fit_on_blocks(rows, FEATURE_SPEC, settings).save(str(tmp_path / "model"))
    found = PipelineModel.load(str(tmp_path / "model"))

    assert_same_rows(tree_nodes(spark, found), tree_nodes(spark, expected))
    assert_same_rows(
        *(
            model.transform(rows).select(*rows.columns, "prediction")
            for model in (found, expected)
        )
    )
    assert staged_rmse(found, rows, FEATURE_SPEC) == pytest.approx(
        staged_rmse(expected, rows, FEATURE_SPEC)
    )
    booster = found.stages[-1]
    assert booster.featureImportances.toArray() == pytest.approx(
        expected.stages[-1].featureImportances.toArray()
    )
    assert (booster.getNumTrees, booster.getMaxDepth(), booster.getStepSize()) == (
        7,
        3,
        0.1,
    )


def test_a_branch_ends_where_nothing_is_left_to_learn(spark):
    steps = spark.range(0, 40, 1, 1).selectExpr(
        "double(id % 8) as x", "if(x < 5, 0.1D, 100 + x * x) as y"
    )
    model = fit_on_blocks(
        steps, FeatureSpec(numeric=["x"], categorical=[], label="y"), Boosting(trees=1)
    )
    assert model.stages[-1].totalNumNodes == 7
    assert_same_rows(predict(model, steps), steps.withColumn("prediction", col("y")))


def test_blocks_refuse_a_null_number(rows):
    with pytest.raises(Exception, match="cannot be fitted on null numbers"):
        fit_on_blocks(
            rows.withColumn("z", nullif("z", lit(0.0))), FEATURE_SPEC, Boosting(trees=1)
        )


def test_batches_are_scored_like_single_rows(spark, rows):
    model = fit_boosted(rows, FEATURE_SPEC, Boosting(trees=2, max_depth=7))
    odd = spark.sql(
        "values (double('inf'), -1e300, 77, null, 0D), (double('-inf'), 1.5D, null, -1, 0D)"
    )
    asked = rows.union(odd)
    assert_predictions_match_spark(model, asked)
    with mock.patch.object(
        GBTRegressionModel, "transform", side_effect=AssertionError("scored row by row")
    ):
        assert set(predict(model, asked.repartition(5)).collect()) == set(
            predict(model, asked).collect()
        )
    with pytest.raises(PythonException, match="null number"):
        predict(model, rows.withColumn("z", nullif("z", lit(0.0)))).collect()


def test_deep_trees_and_bins_taken_as_categories_are_scored_too(rows):
    deep = fit_boosted(rows, FEATURE_SPEC, Boosting(trees=1, max_depth=9))
    assert_predictions_match_spark(deep, rows)
    unordered = Pipeline(
        stages=[*deep.stages[:-1], GBTRegressor(labelCol="y", maxIter=1)]
    ).fit(rows)
    assert_predictions_match_spark(unordered, rows)


def test_an_earlier_log_is_copied_without_a_shuffle(spark, tmp_path):
    earlier = spark.range(0, 50, 1, 3).selectExpr(
        "id",
        "id / 7 as predicted_trip_duration",
        "1D as model_version",
        "timestamp_seconds(id) as created_at",
    )
    log = PredictionLog(spark, str(tmp_path / "log"))
    with written_plans() as plans:
        log.start_from(earlier)
    assert len(plans) == 1 and "Exchange" not in plans[0]
    assert_same_rows(log.read().select(*earlier.columns), earlier)
