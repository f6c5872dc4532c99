"""Tests for incremental jobs: results must not depend on load order, replays or interrupted runs."""

from datetime import date, datetime, timedelta, timezone

import pytest

from meterline import schemas
from meterline.jobs import bronze, reports, silver
from meterline.operators.lineage import split_backlog
from meterline.sources import incremental
from meterline.sources.incremental import ParquetTable
from tests.support import (
    NAN,
    assert_same_rows,
    get_data_file_mtimes,
    create_df,
    make_bronze_row,
    to_records,
    stop_at,
    trip,
    write_file,
)

MONDAY = datetime(2025, 3, 10, 8)
TUESDAY = datetime(2025, 3, 11, 9)

INITIAL_LOAD = [
    make_bronze_row("a", 1),
    make_bronze_row("a", 1, seconds=1200),
    make_bronze_row("b", 1, payment_type=2),
    make_bronze_row("A", 1),
]
SHORTER_RELOAD = [make_bronze_row("a", 2, seconds=300)]
REJECTED_RELOAD = [make_bronze_row("b", 3, ratecodeid=99)] * 2
LOAD_ORDER_CASES = {
    "in order": [INITIAL_LOAD, SHORTER_RELOAD + REJECTED_RELOAD],
    "newest first and replayed": [
        REJECTED_RELOAD + SHORTER_RELOAD,
        INITIAL_LOAD,
        SHORTER_RELOAD + INITIAL_LOAD,
    ],
}


def create_bronze_df(spark, rows):
    return create_df(spark, rows, schemas.BRONZE_SCHEMA)


@pytest.mark.parametrize("runs", LOAD_ORDER_CASES.values(), ids=list(LOAD_ORDER_CASES))
def test_bronze_keeps_latest_load_per_file(spark, tmp_path, runs):
    for rows in runs:
        bronze.apply_loads(create_bronze_df(spark, rows), tmp_path)
    stored_df = bronze.current_bronze_table(spark, tmp_path).read().drop("file_key")
    assert_same_rows(
        stored_df, [make_bronze_row("A", 1), *SHORTER_RELOAD, *REJECTED_RELOAD]
    )


def test_bronze_load_interrupted_before_ledger_write_is_applied_exactly_once(
    spark, tmp_path
):
    bronze.apply_loads(create_bronze_df(spark, INITIAL_LOAD), tmp_path)
    with stop_at(ParquetTable, "append"):
        bronze.apply_loads(create_bronze_df(spark, SHORTER_RELOAD), tmp_path)
    bronze.apply_loads(create_bronze_df(spark, SHORTER_RELOAD), tmp_path)
    mtimes_before = get_data_file_mtimes(tmp_path)
    bronze.apply_loads(create_bronze_df(spark, INITIAL_LOAD + SHORTER_RELOAD), tmp_path)
    assert get_data_file_mtimes(tmp_path) == mtimes_before
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).drop("file_key"),
        INITIAL_LOAD[2:] + SHORTER_RELOAD,
    )


@pytest.mark.parametrize("runs", LOAD_ORDER_CASES.values(), ids=list(LOAD_ORDER_CASES))
def test_reload_retracts_superseded_load_from_totals(spark, tmp_path, runs):
    with stop_at(reports, "write_parquet"):
        reports.update_totals(create_bronze_df(spark, runs[0]), tmp_path)
    for rows in runs:
        totals_df = reports.update_totals(create_bronze_df(spark, rows), tmp_path)
    assert to_records(totals_df) == [
        {"pickuphour": 7, "payment_type": 1, "total_trips": 2, "avg_duration": 7.5}
    ]


def test_split_backlog_keeps_each_load_in_one_batch(spark):
    rows = INITIAL_LOAD + SHORTER_RELOAD + REJECTED_RELOAD
    for batch_df, expected in zip(
        split_backlog(create_bronze_df(spark, rows), 3),
        (INITIAL_LOAD, SHORTER_RELOAD, REJECTED_RELOAD),
    ):
        assert_same_rows(batch_df, expected)


def read_tip_amounts(spark, path):
    return sorted(
        row.tip_amount
        for row in silver.merged_silver_table(spark, path).read().collect()
    )


def test_merge_keeps_latest_valid_version_and_skips_unaffected_partitions(
    spark, tmp_path
):
    initial_rows = [
        trip(MONDAY, tip_amount=1.0),
        trip(MONDAY, tip_amount=2.0),
        trip(TUESDAY, tip_amount=9.0),
    ]
    silver.merge_trips(create_df(spark, initial_rows), tmp_path)
    monday_mtimes = get_data_file_mtimes(tmp_path / "pickup_date=2025-03-10")
    out_of_order_batches = [
        [
            make_bronze_row(day=3, pickup=TUESDAY, tip_amount=3.0),
            make_bronze_row(day=4, pickup=TUESDAY, tip_amount=NAN),
        ],
        [
            make_bronze_row(day=2, pickup=TUESDAY, tip_amount=8.0),
            make_bronze_row(day=2, pickup=TUESDAY, vendorid=1, tip_amount=4.0),
        ],
    ]
    for rows in out_of_order_batches:
        silver.merge_trips(create_bronze_df(spark, rows), tmp_path)
    assert read_tip_amounts(spark, tmp_path) == [2.0, 3.0, 4.0]
    assert get_data_file_mtimes(tmp_path / "pickup_date=2025-03-10") == monday_mtimes


def test_merge_interrupted_after_partition_delete_recovers_without_data_loss(
    spark, tmp_path
):
    silver.merge_trips(
        create_df(spark, [trip(MONDAY, tip_amount=1.0), trip(MONDAY, vendorid=1)]),
        tmp_path,
    )
    correction_df = create_bronze_df(
        spark, [make_bronze_row(pickup=MONDAY, tip_amount=5.0)]
    )
    with stop_at(ParquetTable, "replace_partitions"):
        silver.merge_trips(correction_df, tmp_path)
    for name in get_data_file_mtimes(tmp_path):
        (tmp_path / name).unlink()
    silver.merge_trips(correction_df, tmp_path)
    assert read_tip_amounts(spark, tmp_path) == [2.0, 5.0]


def test_backfill_is_idempotent_and_preserves_existing_files(spark, tmp_path):
    silver.add_delivery(
        create_df(spark, [trip(MONDAY), trip(TUESDAY)]), tmp_path, "march"
    )
    mtimes_before = get_data_file_mtimes(tmp_path)
    late_df = create_bronze_df(
        spark,
        [make_bronze_row(pickup=TUESDAY), make_bronze_row(pickup=datetime(2010, 1, 1))],
    )
    for _ in range(2):
        silver.add_delivery(late_df, tmp_path, "2025-04-01 06:00")
    assert mtimes_before.items() <= get_data_file_mtimes(tmp_path).items()
    counts = (
        silver.dated_silver_table(spark, tmp_path)
        .read()
        .groupBy("pickup_date")
        .count()
        .collect()
    )
    assert dict(counts) == {MONDAY.date(): 1, TUESDAY.date(): 2, date(2010, 1, 1): 1}


def test_append_does_not_commit_orphaned_temporary_files(spark, tmp_path):
    write_file(
        tmp_path
        / "_temporary"
        / "0"
        / "task_202504010600_0001_m_000000"
        / "part-0.parquet",
        [trip(vendorid=9)],
    )
    table = ParquetTable(spark, tmp_path, schemas.TRIP_SCHEMA)
    table.append(create_df(spark, [trip()]))
    assert to_records(table.read()) == [trip()]


@pytest.mark.parametrize("max_hashes", [1, 100])
def test_append_new_deduplicates_with_and_without_prefilter(
    spark, tmp_path, monkeypatch, max_hashes
):
    monkeypatch.setattr(incremental, "PREFILTER_FROM_BYTES", 0)
    monkeypatch.setattr(incremental, "PREFILTER_MAX_HASHES", max_hashes)
    existing_rows = [trip(extra=value) for value in (None, NAN, 0.0, 1.0)]
    table = ParquetTable(spark, tmp_path, schemas.TRIP_SCHEMA)
    table.append(create_df(spark, existing_rows))
    table.append_new(
        create_df(spark, [trip(extra=value) for value in (None, -NAN, -0.0, 2.0, 2.0)])
    )
    assert_same_rows(table.read(), [*existing_rows, trip(extra=2.0)])


def test_read_beside_prunes_unaffected_partitions(spark, tmp_path):
    table = ParquetTable(spark, tmp_path, schemas.TRIP_SCHEMA, ["store_and_fwd_flag"])
    table.append(
        create_df(
            spark, [trip(store_and_fwd_flag=flag) for flag in ("Y", "a/b: é", None)]
        )
    )
    matching_rows = [trip(store_and_fwd_flag=flag) for flag in ("a/b: é", None)]
    pruned_df = table.read_beside(
        create_df(spark, [*matching_rows, trip(store_and_fwd_flag="new")])
    )
    assert len(pruned_df.inputFiles()) == 2
    assert_same_rows(pruned_df, matching_rows)


def test_merging_replayed_or_stale_load_does_not_rewrite_files(spark, tmp_path):
    latest_rows = [
        make_bronze_row(day=3, pickup=MONDAY),
        make_bronze_row(day=3, pickup=TUESDAY),
    ]
    silver.merge_trips(create_bronze_df(spark, latest_rows), tmp_path)
    mtimes_before = get_data_file_mtimes(tmp_path)
    silver.merge_trips(
        create_bronze_df(
            spark, [*latest_rows, make_bronze_row(day=2, pickup=MONDAY, tip_amount=9.0)]
        ),
        tmp_path,
    )
    assert get_data_file_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize("time", ["tpep_pickup_datetime", "ingestion_timestamp"])
def test_read_beside_prunes_unaffected_15_minute_buckets(spark, tmp_path, capsys, time):
    def make_rows_at(*minute_offsets):
        start = datetime(
            2025, 3, 9, tzinfo=None if time == schemas.PICKUP else timezone.utc
        )
        return [
            make_bronze_row()
            | {time: None if offset is None else start + timedelta(minutes=offset)}
            for offset in minute_offsets
        ]

    table = ParquetTable(spark, tmp_path, schemas.BRONZE_SCHEMA, ["vendorid"], time)
    table.append(create_bronze_df(spark, make_rows_at(None, *range(0, 1440, 5))))
    pruned_df = table.read_beside(
        create_bronze_df(spark, make_rows_at(150, 164.9, 420, None))
    )
    assert_same_rows(pruned_df, make_rows_at(150, 155, 160, 420, 425, 430, None))
    pruned_df.explain("formatted")
    assert f"GreaterThanOrEqual({time}" in capsys.readouterr().out

    scattered_rows = make_rows_at(*range(0, 1440, 45))
    actual_rows = to_records(table.read_beside(create_bronze_df(spark, scattered_rows)))
    assert all(row in actual_rows for row in scattered_rows)
