"""Tests for categorical encoding and train/test splitting."""

import math
from collections import Counter

import pytest

from meterline.ml import features, splitting
from meterline.plans import features as feature_queries
from meterline.schemas import INT, build_schema
from tests.support import assert_same_rows, create_df, to_records


def codes(spark, *values):
    return create_df(
        spark, ({"code": value} for value in values), build_schema(code=INT)
    )


def test_indexing_breaks_ties_lexicographically_and_maps_unseen_values_to_last_index(
    spark,
):
    indexed_df = features.index_categories(
        codes(spark, 5, 5, 5, 10, 10, 2, 2, 1), codes(spark, 77, None, 2), ["code"]
    )
    assert {row.category: row.category_index for row in indexed_df.collect()} == {
        5: 0,
        10: 1,
        2: 2,
        1: 3,
        77: 4,
        None: 4,
    }


def test_unseen_values_encode_to_zero_vectors(spark):
    encoded_df = features.encode_categories(
        codes(spark, 5, 5, 2), codes(spark, 77, None, 2), ["code"]
    )
    assert {row.code: row.code_ohe for row in encoded_df.collect()} == {
        2: [0, 1],
        77: [0, 0],
        None: [0, 0],
    }


def test_empty_vocabulary_yields_index_zero_and_empty_vector(spark):
    assert (
        features.index_categories(codes(spark), codes(spark, 3), ["code"])
        .first()
        .category_index
        == 0
    )
    assert (
        features.encode_categories(codes(spark), codes(spark, 3), ["code"])
        .first()
        .code_ohe
        == []
    )


def test_high_cardinality_column_is_indexed_and_encoded_without_collecting_vocabulary(
    spark, monkeypatch
):
    values = [*range(10_050), 10_007]
    vocabulary = sorted(set(values), key=lambda value: (value != 10_007, str(value)))
    train_df = codes(spark, *values)
    test_df = codes(spark, 9_999, -1)
    assert features.learn_vocabularies(train_df, ["code"]) == {
        "code": list(map(str, vocabulary))
    }

    monkeypatch.delattr(features, "learn_vocabularies")
    indexes = {
        row.category: row.category_index
        for row in features.index_categories(train_df, test_df, ["code"]).collect()
    }
    assert indexes == {value: index for index, value in enumerate([*vocabulary, -1])}
    for row in features.encode_categories(train_df, test_df, ["code"]).collect():
        assert row.code_ohe == [value == row.code for value in vocabulary]
    vectors_df = features.feature_vectors(
        train_df.selectExpr("code", "0.5D as x"), features.FeatureSpec(["x"], ["code"])
    )
    assert vectors_df.filter("code = 42").first().features == [
        0.5,
        *(value == 42 for value in vocabulary),
    ]


def test_random_split_is_complete_uniform_and_deterministic(spark, medium_data):
    split_df = feature_queries.train_test_split(spark, medium_data)
    rows = to_records(split_df)
    assert rows == to_records(feature_queries.train_test_split(spark, medium_data))
    assert_same_rows(
        split_df.drop("split"), feature_queries.select_features(spark, medium_data)
    )
    for column in (None, "pickuphour", "dayof_week"):
        test_counts = Counter(row.get(column) for row in rows if row["split"] == "test")
        for group, size in Counter(row.get(column) for row in rows).items():
            assert abs(test_counts[group] - 0.2 * size) <= 2 * math.sqrt(size)


def test_duplicate_rows_are_split_according_to_weights(spark):
    duplicates_df = spark.range(10_000).selectExpr("1 as same").repartition(5)
    split = splitting.materialize_split(
        duplicates_df, {"a": 2, "never": 0, "b": 1, "test": 1}, seed=1
    )
    sizes = dict(split.rows.groupBy("split").count().collect())
    assert sizes == pytest.approx({"a": 5_000, "b": 2_500, "test": 2_500}, abs=200)
    assert (split.train.count(), split.test.count()) == (
        sizes["a"] + sizes["b"],
        sizes["test"],
    )


def test_keyed_split_is_independent_of_other_rows(silver):
    predicate = "pickuphour < 12"
    subset_split_df = splitting.keyed_split(silver.filter(predicate).repartition(3))
    assert_same_rows(subset_split_df, splitting.keyed_split(silver).filter(predicate))
