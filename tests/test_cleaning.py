"""Boundary value tests for the cleaning rules."""

import pytest

from meterline import schemas
from meterline.operators import cleaning, quality
from meterline.operators.layout import conform_trips
from tests.support import (
    ARCHIVE_SCHEMA,
    INF,
    NAN,
    make_archive_row,
    assert_same_rows,
    create_df,
    make_bronze_row,
    to_records,
    trip,
)

VALID_CASES = [
    {"passenger_count": 9},
    {"trip_distance": 0.01},
    {"trip_distance": 199.99},
    {"seconds": 1},
    {"seconds": 7200},
    {"fare_amount": 0.01},
    {"fare_amount": 500.0},
    {"ratecodeid": 7},
    {"tip_amount": -1.0},
    {"tip_amount": INF},
    {"store_and_fwd_flag": ""},
    {"file": None},
]
REJECTED_CASES = [
    ({"passenger_count": 0}, ["passengers"]),
    ({"passenger_count": -1}, ["passengers"]),
    ({"passenger_count": None}, ["complete"]),
    ({"trip_distance": 0.0}, ["distance"]),
    ({"trip_distance": 200.0}, ["distance"]),
    ({"trip_distance": INF}, ["distance"]),
    ({"trip_distance": NAN}, ["complete"]),
    ({"seconds": 0}, ["duration"]),
    ({"seconds": -60}, ["duration"]),
    ({"seconds": 7201}, ["duration"]),
    ({"pickup": None}, ["complete"]),
    ({"fare_amount": 0.0}, ["fare"]),
    ({"fare_amount": 500.01}, ["fare"]),
    ({"fare_amount": NAN}, ["complete"]),
    ({"ratecodeid": 99}, ["rate_code"]),
    ({"ratecodeid": None}, ["complete"]),
    ({"tip_amount": NAN}, ["complete"]),
    ({"store_and_fwd_flag": None}, ["complete"]),
    (
        {"extra": None, "ratecodeid": 99, "seconds": 0},
        ["complete", "duration", "rate_code"],
    ),
]


@pytest.mark.parametrize("change", VALID_CASES, ids=str)
def test_valid_trip_is_retained(spark, change):
    bronze = create_df(spark, [make_bronze_row(**change)], schemas.BRONZE_SCHEMA)
    assert len(cleaning.clean_trips(bronze).collect()) == 1
    assert quality.get_rejected_trips(bronze).collect() == []


@pytest.mark.parametrize(("change", "reasons"), REJECTED_CASES, ids=str)
def test_invalid_trip_is_rejected_with_expected_reasons(spark, change, reasons):
    bronze = create_df(spark, [make_bronze_row(**change)], schemas.BRONZE_SCHEMA)
    assert cleaning.clean_trips(bronze).collect() == []
    assert [
        row.failed_rules for row in quality.get_rejected_trips(bronze).collect()
    ] == [reasons]


def test_silver_preserves_duplicates_and_adds_derived_columns(spark):
    silver = cleaning.clean_trips(
        create_df(spark, [make_bronze_row()] * 2, schemas.BRONZE_SCHEMA)
    )
    assert_same_rows(
        silver,
        [
            {
                **trip(),
                "trip_duration": 10.0,
                "pickuphour": 7,
                "dayof_week": 1,
                "month": 1,
            }
        ]
        * 2,
    )


def test_column_matching_is_case_insensitive(spark):
    mixed_case_names = {
        "vendorid": "VendorID",
        "ratecodeid": "RatecodeID",
        "source_file": "Source_File",
    }
    bronze = create_df(
        spark,
        [make_bronze_row(), make_bronze_row(ratecodeid=99)],
        schemas.BRONZE_SCHEMA,
    ).withColumnsRenamed(mixed_case_names)
    silver = cleaning.clean_trips(bronze)
    assert [row.RatecodeID for row in silver.collect()] == [1]
    assert "Source_File" not in silver.columns
    assert [
        row.in_silver for row in cleaning.with_validation_flags(bronze).collect()
    ] == [True, False]


def test_rule_bounds_are_configurable(spark):
    trips = create_df(
        spark, [trip(trip_distance=miles) for miles in (1.0, 2.0, 300.0, 400.0)]
    )
    valid_df = cleaning.clean_trips(trips, [cleaning.distance_rule(low=1, high=400)])
    assert [row.trip_distance for row in valid_df.collect()] == [2.0, 300.0]


def test_drop_incomplete_accepts_column_subset(spark):
    trips = create_df(spark, [trip(extra=None), trip(tip_amount=NAN)])
    assert [
        row.extra for row in cleaning.drop_incomplete(trips, ["TIP_AMOUNT"]).collect()
    ] == [None]


def test_drop_lineage_is_noop_without_lineage_columns(spark):
    assert (
        cleaning.drop_lineage(create_df(spark, [trip()])).columns
        == schemas.TRIP_SCHEMA.names
    )


def test_conform_trips_nulls_only_legacy_values_with_lossy_casts(spark):
    rows = [
        make_archive_row(passenger_count=2.0),
        make_archive_row(passenger_count=1.5, vendorid=2**31, ratecodeid=None),
    ]
    expected = [
        {**trip(passenger_count=2), "lost_values": 0},
        {
            **trip(passenger_count=None, vendorid=None, ratecodeid=None),
            "lost_values": 2,
        },
    ]
    assert to_records(conform_trips(create_df(spark, rows, ARCHIVE_SCHEMA))) == expected


def test_conform_trips_raises_on_missing_required_column(spark):
    with pytest.raises(ValueError, match="fare_amount"):
        conform_trips(create_df(spark, [trip()]).drop("fare_amount"))


def test_reconciliation_skips_infinite_amounts(spark):
    rows = [
        trip(),
        trip(total_amount=19.004),
        trip(total_amount=20.0),
        trip(total_amount=18.5),
        trip(tip_amount=-INF),
    ]
    expected = {
        "vendorid": 2,
        "payment_type": 1,
        "trips": 4,
        "over_rows": 1,
        "under_rows": 1,
        "abs_gap_total": 1.5,
    }
    assert_same_rows(quality.reconcile_totals(create_df(spark, rows)), [expected])


def test_one_reversal_cancels_one_silver_row(spark):
    rows = [
        *[trip()] * 3,
        trip(passenger_count=0),
        *[trip(fare_amount=-12.0)] * 2,
        trip(fare_amount=-6.0),
    ]
    reversals = quality.find_fare_reversals(create_df(spark, rows)).collect()
    assert sorted(tuple(row)[-4:] for row in reversals) == [
        (6.0, 1, 0, 0),
        (12.0, 2, 4, 2),
    ]
