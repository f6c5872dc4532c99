"""End-to-end CLI tests, from raw file ingestion to prediction logging."""

import pytest

from meterline import schemas
from meterline.cli import main
from meterline.sources import tables
from meterline.sources.parquet import read_parquet
from tests.support import make_request_row, make_bronze_row, write_file


def run_cli(command: str, **options) -> None:
    main(
        [
            *command.split(),
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_daily_commands_run_end_to_end(
    spark, small_data, silver, tmp_path, monkeypatch, capsys
):
    monkeypatch.setenv("DATABASE_ADDRESS", str(tmp_path / "warehouse"))
    run_cli(
        "ingest",
        source=tables.path(small_data, tables.TRIPS),
        output=tmp_path / "bronze",
    )
    run_cli("clean", source=tmp_path / "bronze")
    run_cli("report payment", output=tmp_path / "report")
    run_cli("train", model=tmp_path / "model", trees=1)
    requests_path = write_file(
        tmp_path / "requests.parquet",
        [make_request_row(1), make_request_row(2, tip_amount=None)],
        schemas.REQUEST_SCHEMA,
    )
    for command in (
        "score",
        "score --table answers",
        "score --table answers --connections 2",
    ):
        run_cli(
            command,
            source=requests_path,
            model=tmp_path / "model",
            log=tmp_path / "log",
            rejects=tmp_path / "rejects",
        )

    assert "rmse" in capsys.readouterr().out
    assert (
        sum(
            row.total_trips
            for row in read_parquet(spark, tmp_path / "report").collect()
        )
        == silver.count()
    )
    assert [
        (row.id, row.request_id)
        for row in read_parquet(spark, tmp_path / "log").collect()
    ] == [(1, 1)]
    assert [
        row.id
        for row in read_parquet(spark, tmp_path / "warehouse" / "answers").collect()
    ] == [1]


@pytest.mark.parametrize(
    ("command", "rows"),
    [
        ("apply-loads --source=loads --store=out", 3),
        ("merge --source=loads --store=out", 1),
        ("backfill --source=loads --store=out --delivery april", 2),
        ("stream distinct --source=loads --store=out --checkpoint=state", 2),
        ("compact --source=loads --output=out --file-count 2", 3),
        ("quarantine --source=loads --output=silver --rejects=out", 1),
        ("unify --archive=loads --current=loads --output=out", 6),
        ("export --source=loads --output=layers --database=. --table out", 2),
    ],
)
def test_commands_write_expected_row_counts(spark, tmp_path, command, rows):
    write_file(
        tmp_path / "loads" / "a.parquet",
        [make_bronze_row(), make_bronze_row(), make_bronze_row(ratecodeid=99)],
        schemas.BRONZE_SCHEMA,
    )
    run_cli(command.replace("=", f"={tmp_path}/"))
    assert read_parquet(spark, tmp_path / "out").count() == rows


def test_rejects_output_path_overlapping_source(spark, tmp_path):
    source = write_file(
        tmp_path / "silver_data" / "a.parquet",
        [make_bronze_row()],
        schemas.BRONZE_SCHEMA,
    )
    with pytest.raises(ValueError, match="overlaps"):
        run_cli("clean", source=source, database=tmp_path)


def test_named_query_prints_results(spark, small_data, capsys):
    run_cli("query cleaning_funnel", data=small_data)
    assert "rate_code" in capsys.readouterr().out


def test_missing_database_address_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="DATABASE_ADDRESS"):
        run_cli("clean", source=tmp_path)
