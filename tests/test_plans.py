"""Tests for physical plan properties that affect scalability, such as scans, shuffles and predicate pushdown."""

import re

import pytest

from meterline.jobs.silver import merge_trips
from meterline.operators.lineage import get_latest_trip_versions
from meterline.operators.ordering import number_rows
from meterline.operators.quality import find_duplicate_trips
from meterline.plans import (
    cleaning,
    features,
    profiles,
    quality,
    reports,
    serving,
    storage,
)
from meterline.sources import tables
from tests.support import NAN, create_df, get_physical_plan, trip, written_plans

# Queries that scan their table once, each paired with its maximum allowed shuffle count.
SINGLE_SCAN_QUERIES = [
    (cleaning.silver_clean, 0),
    (features.train_test_split, 0),
    (features.keyed_split, 0),
    (profiles.trip_preview, 0),
    (profiles.null_profile, 1),
    (profiles.approx_distinct_profile, 1),
    (profiles.distinct_values, 1),
    (profiles.target_correlation, 1),
    (profiles.median_by_category, 2),
    (profiles.category_effects, 2),
    (quality.cleaning_funnel, 1),
    (quality.column_histograms, 1),
    (quality.duplicate_trips, 1),
    (quality.fare_reversals, 1),
    (quality.silver_settled, 1),
    (reports.payment_analysis, 1),
    (reports.duration_cube, 2),
    (reports.daily_trend, 2),
    (reports.route_durations, 2),
    (serving.request_validate, 1),
    (storage.load_audit, 2),
]


@pytest.mark.parametrize(
    ("query", "shuffles"),
    SINGLE_SCAN_QUERIES,
    ids=[query.__name__ for query, _ in SINGLE_SCAN_QUERIES],
)
def test_plan_has_single_scan_bounded_shuffles_and_no_python_udfs(
    spark, small_data, query, shuffles
):
    plan = get_physical_plan(query(spark, small_data))
    assert plan.count("FileScan") == 1
    assert plan.count("- Exchange ") <= shuffles
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_cleaning_filters_are_pushed_down_to_scan(spark, small_data, capsys):
    cleaning.silver_clean(spark, small_data).explain("formatted")
    pushed_filters = re.search(r"PushedFilters: (.*)", capsys.readouterr().out)[1]
    for condition in (
        "IsNotNull(extra)",
        "LessThan(trip_distance,200.0)",
        "Not(EqualTo(ratecodeid,99))",
    ):
        assert condition in pushed_filters


def test_scan_prunes_unused_columns(spark, small_data):
    plan = get_physical_plan(profiles.distinct_values(spark, small_data))
    assert "ReadSchema: struct<vendorid:int,cbd_congestion_fee:double>" in plan


def test_request_bodies_are_parsed_once_and_not_shuffled(spark, small_data):
    plan = get_physical_plan(
        serving.request_validate(spark, small_data).filter("is_valid")
    )
    assert plan.count("from_json") == 1
    assert "body#" not in plan[: plan.index("partial_first")]


def test_trip_versions_are_partially_deduplicated_before_shuffle(spark, small_data):
    plan = get_physical_plan(
        get_latest_trip_versions(tables.read_loads(spark, small_data))
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan[plan.index("Exchange") :])


def test_find_duplicate_trips_puts_low_cardinality_shuffle_keys_last(spark):
    repeated_rows = [trip(), dict.fromkeys(trip()), trip(extra=NAN)]
    single_rows = [
        trip(tip_amount=None),
        trip(store_and_fwd_flag="n"),
        trip(mta_tax=0.0),
        trip(mta_tax=-0.0),
    ]
    trips_df = create_df(spark, [*repeated_rows, *single_rows, *repeated_rows, trip()])
    duplicates_df = find_duplicate_trips(trips_df)
    shuffle_keys = re.findall(
        r"(\w+)#",
        re.search(r"Exchange hashpartitioning(.*)", get_physical_plan(duplicates_df))[
            1
        ],
    )
    low_cardinality_columns = {
        "vendorid",
        "passenger_count",
        "ratecodeid",
        "payment_type",
        "extra",
        "mta_tax",
        "airport_fee",
    }
    assert sorted(shuffle_keys) == sorted(
        trips_df.columns
    ) and low_cardinality_columns <= set(shuffle_keys[-12:])
    assert duplicates_df.columns == [*trips_df.columns, "copies", "in_silver"]
    duplicate_counts = {
        (row.mta_tax, row.in_silver): row.copies for row in duplicates_df.collect()
    }
    assert duplicate_counts == {
        (0.5, True): 3,
        (None, False): 2,
        (0.5, False): 2,
        (0.0, True): 2,
    }


def test_number_rows_uses_single_range_shuffle(spark):
    with written_plans() as plans:
        plans.append(
            get_physical_plan(
                number_rows(
                    spark.range(100).selectExpr("-id as place"), ["place"], "serial"
                )
            )
        )
    assert "".join(plans).count(
        "Exchange rangepartitioning"
    ) == 1 and "Exchange hash" not in "".join(plans)


def test_log_report_shuffles_only_bucket_counts_and_rows_in_selected_buckets(
    spark, small_data
):
    with written_plans() as plans:
        plans.append(
            get_physical_plan(serving.prediction_log_report(spark, small_data))
        )
    count_plan, rank_plan = (
        plan[plan.rindex("Exchange hash") :]
        for plan in plans
        if "predicted_trip_duration" in plan
    )
    assert (
        re.search(r"Exchange hashpartitioning\(_cell#\d+, \d+\)", count_plan)
        and "BroadcastHashJoin" in rank_plan
    )


def test_merge_excludes_unmatched_existing_trips_from_window(spark, tmp_path):
    merge_trips(create_df(spark, [trip(), trip(vendorid=1)]), tmp_path)
    with written_plans() as plans:
        merge_trips(create_df(spark, [trip(tip_amount=9.0)]), tmp_path)
    _, changes_plan, staging_plan, _ = plans
    assert re.search(
        "BroadcastHashJoin .*LeftSemi",
        changes_plan[changes_plan.index("Exchange hash") :],
    )
    assert "Window" not in staging_plan and "- Exchange " not in staging_plan
