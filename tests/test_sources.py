"""Tests for Parquet datasets, database tables and scratch storage."""

from collections import Counter
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, rand, spark_partition_id

from meterline import schemas
from meterline.jobs import bronze, refresh, silver, training
from meterline.ml.features import FeatureSpec
from meterline.plans import storage
from meterline.sources import files, scratch, tables
from meterline.sources.database import (
    FolderDatabase,
    JdbcDatabase,
    database_from_environment,
    scratch_database,
)
from meterline.sources.parquet import read_parquet, write_parquet
from tests.support import (
    ARCHIVE_SCHEMA,
    INF,
    NAN,
    make_archive_row,
    assert_same_rows,
    get_data_file_mtimes,
    create_df,
    make_bronze_row,
    get_physical_plan,
    to_records,
    temporary_settings,
    trip,
    utc,
    write_file,
)


@pytest.fixture(scope="module")
def database(spark):
    return scratch_database(spark)


def test_bronze_keeps_all_rows_with_single_ingestion_timestamp(spark, awkward_data):
    bronze_df = storage.bronze_ingest(spark, awkward_data)
    assert_same_rows(
        bronze_df.select(*schemas.TRIP_SCHEMA.names), tables.trips(spark, awkward_data)
    )
    (first,), (second,) = (
        bronze_df.select(*schemas.LINEAGE_SCHEMA.names).distinct().collect()
        for _ in range(2)
    )
    assert first == second
    assert first.source_file.endswith("/taxi_trips.parquet")


def test_bronze_preserves_source_file_names_and_overwrites_on_rerun(spark, tmp_path):
    file_names = ["plain.parquet", "dépôt 1+2 100%.parquet"]
    for vendor_id, file_name in enumerate(file_names):
        write_file(tmp_path / "raw" / file_name, [trip(vendorid=vendor_id)])
    bronze.ingest(spark, tmp_path / "raw", tmp_path / "bronze")
    bronze_rows = to_records(
        bronze.ingest(
            spark, tmp_path / "raw", tmp_path / "bronze", utc(2025, 4, 1)
        ).orderBy("vendorid")
    )
    assert [row["source_file"].rpartition("/")[2] for row in bronze_rows] == file_names
    assert {row["ingestion_timestamp"] for row in bronze_rows} == {utc(2025, 4, 1)}


def test_bronze_reads_mixed_case_columns_and_wider_code_types(spark, tmp_path):
    wide_types_df = create_df(
        spark, [trip()], schemas.RAW_FILE_SCHEMA
    ).withColumnRenamed("vendorid", "VendorID")
    wide_types_df.write.parquet(str(tmp_path / "raw"))
    write_file(tmp_path / "raw" / "narrow.parquet", [trip()])
    bronze_df = bronze.ingest(spark, tmp_path / "raw", tmp_path / "bronze")
    assert bronze_df.schema == schemas.BRONZE_SCHEMA
    assert_same_rows(bronze_df.select(*schemas.TRIP_SCHEMA.names), [trip()] * 2)


def test_bronze_conforms_legacy_schemas_and_preserves_new_columns(spark, tmp_path):
    write_file(tmp_path / "raw" / "current [1].parquet", [trip()])
    write_file(tmp_path / "raw" / "no-fee.parquet", [trip()], schemas.TRIP_SCHEMA[:-1])
    write_file(
        tmp_path / "raw" / "old.parquet",
        [make_archive_row(), make_archive_row(passenger_count=1.5)],
        ARCHIVE_SCHEMA,
    )
    write_file(
        tmp_path / "raw" / "new.parquet",
        [trip(note="x")],
        schemas.build_schema(schemas.TRIP_SCHEMA, note=schemas.STRING),
    )
    bronze_df = bronze.ingest(spark, tmp_path / "raw", tmp_path / "bronze")
    extra_value_counts = Counter(
        map(tuple, bronze_df.select("note", "lost_values").collect())
    )
    assert extra_value_counts == {
        (None, None): 2,
        ("x", None): 1,
        (None, 0): 1,
        (None, 1): 1,
    }
    silver_df = silver.refresh_dataset(spark, tmp_path / "bronze", tmp_path / "silver")
    assert_same_rows(silver_df.drop(*schemas.DERIVED_SCHEMA.names), [trip()] * 4)


def test_missing_column_error_names_file_and_leaves_bronze_unchanged(spark, tmp_path):
    write_file(tmp_path / "raw" / "whole.parquet", [trip()])
    bronze.ingest(spark, tmp_path / "raw", tmp_path / "bronze")
    mtimes_before = get_data_file_mtimes(tmp_path / "bronze")
    write_file(tmp_path / "raw" / "short.parquet", [trip()], schemas.TRIP_SCHEMA[1:])
    with pytest.raises(ValueError, match=r"short\.parquet.*lacks vendorid"):
        bronze.ingest(spark, tmp_path / "raw", tmp_path / "bronze")
    assert get_data_file_mtimes(tmp_path / "bronze") == mtimes_before


@pytest.mark.parametrize("target", ["raw", "", "raw/inside", "other/../raw/"])
def test_job_rejects_overlapping_input_and_output_paths(spark, tmp_path, target):
    write_file(tmp_path / "raw" / "a.parquet", [trip()])
    with pytest.raises(ValueError, match="overlaps"):
        bronze.compact(spark, tmp_path / "raw", f"{tmp_path}/{target}", 1)
    assert list(get_data_file_mtimes(tmp_path)) == ["raw/a.parquet"]


def test_compaction_distributes_rows_evenly(spark, small_data):
    compacted_df = storage.parquet_compact(spark, small_data)
    rows_per_file = Counter(
        row.file_name for row in compacted_df.select("file_name").collect()
    )
    assert len(rows_per_file) == 8
    assert max(rows_per_file.values()) - min(rows_per_file.values()) <= 1
    assert_same_rows(
        compacted_df.drop("file_name"), tables.read_loads(spark, small_data)
    )


def test_compaction_distributes_duplicate_rows_and_removes_stale_files(spark, tmp_path):
    source = write_file(tmp_path / "raw.parquet", [trip(tip_amount=NAN)] * 200)
    target = tmp_path / "compacted"
    bronze.compact(spark, source, target, 8)
    mtimes_before = get_data_file_mtimes(target)
    assert bronze.compact(spark, source, target, 1).count() == 200
    assert (len(mtimes_before), len(get_data_file_mtimes(target))) == (8, 1)
    assert not mtimes_before.keys() & get_data_file_mtimes(target).keys()


def test_partitioned_write_uses_static_overwrite_regardless_of_session_config(
    spark, tmp_path
):
    with temporary_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        write_parquet(
            create_df(spark, [trip(vendorid=1)]), tmp_path, partition_by=["vendorid"]
        )
        assert to_records(
            write_parquet(
                create_df(spark, [trip()]), tmp_path, partition_by=["vendorid"]
            )
        ) == [trip()]


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    df = spark.range(0, 40_000, 1, 8).selectExpr(
        "id", "if(id % 100 = 0, 'rare', 'hot') as kind"
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"}
    ):
        assert write_parquet(df, tmp_path, partition_by=["kind"]).count() == 40_000
    assert len(get_data_file_mtimes(tmp_path / "kind=hot")) > 1


def test_medium_skewed_partition_is_split_and_session_config_is_unchanged(
    spark, tmp_path
):
    df = write_parquet(
        spark.range(0, 800_000, 1, 8).selectExpr("id % 1000 as n", "'hot' as kind"),
        tmp_path / "rows",
    )
    conf_before = dict(spark.conf.getAll)
    stored_df = write_parquet(
        df.withColumn("noise", rand(1)), tmp_path / "out", partition_by=["kind"]
    )
    assert stored_df.count() == 800_000
    assert len(get_data_file_mtimes(tmp_path / "out")) > 1
    assert spark.conf.getAll == conf_before


def test_refresh_splits_rows_between_silver_and_quarantine_on_every_run(
    spark, tmp_path
):
    source = write_file(
        tmp_path / "bronze.parquet",
        [make_bronze_row(), make_bronze_row(), make_bronze_row(ratecodeid=99)],
        schemas.BRONZE_SCHEMA,
    )
    for _ in range(2):
        rejected_df = silver.refresh_with_quarantine(
            spark, source, tmp_path / "silver", tmp_path / "quarantine"
        )
        assert (
            read_parquet(spark, tmp_path / "silver").count(),
            rejected_df.count(),
        ) == (2, 1)


def test_export_preserves_timestamps_strings_and_numbers_and_overwrites_table(
    spark, tmp_path, database
):
    pickups = [
        datetime(2025, 3, 9, 2, 30, 0, 123_456),
        datetime(2024, 11, 3, 1, 30),
        datetime(1969, 1, 1, 0, 0, 0, 1),
    ]
    rows = [
        trip(pickup, store_and_fwd_flag=flag)
        for pickup in pickups
        for flag in ("", " y ", "é🚕", "n" * 40_000)
    ]
    rows += [trip(tip_amount=tip) for tip in (INF, -INF, 0.1 + 0.2)]
    raw_path = write_file(tmp_path / "raw.parquet", rows)
    for _ in range(2):
        exported_df = refresh.export_silver(
            spark, raw_path, tmp_path / "layers", database
        )
    assert isinstance(database, JdbcDatabase)
    assert_same_rows(exported_df.select(*schemas.TRIP_SCHEMA.names), rows)
    assert_same_rows(exported_df, read_parquet(spark, tmp_path / "layers" / "silver"))


def test_silver_table_refresh_accepts_rows_without_lineage(spark, tmp_path, database):
    source = write_file(tmp_path / "bronze.parquet", [trip(), trip(ratecodeid=99)])
    assert silver.refresh_table(spark, source, database).count() == 1


def test_partitioned_jdbc_read_does_not_drop_or_duplicate_rows(spark, database):
    df = spark.range(100).selectExpr(
        "id", "if(id % 9 = 0, null, id * id / 7 - 50) as Amount"
    )
    database.replace(df, "amounts")
    partitioned_df = database.read(spark, "amounts", split_by="AMOUNT")
    assert partitioned_df.rdd.getNumPartitions() == database.connections
    assert_same_rows(partitioned_df, df)


def test_partitioned_jdbc_read_is_balanced_for_skewed_and_non_finite_values(
    spark, database
):
    df = spark.range(4000).selectExpr(
        "nvl(get(array('inf', '-inf', 'nan'), id), exp(id / 1000)) as minutes"
    )
    database.replace(df, "skewed")
    partitioned_df = database.read(spark, "skewed", split_by="minutes")
    partition_sizes = [
        row[1] for row in partitioned_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        len(partition_sizes) == database.connections
        and max(partition_sizes) < 1.2 * 4000 / database.connections
    )
    assert_same_rows(partitioned_df, df)
    assert JdbcDatabase(database.url).read(spark, "skewed").dtypes == [
        ("minutes", "double")
    ]


def test_jdbc_write_computes_input_once_at_full_parallelism_despite_connection_limit(
    spark, database
):
    task_count = spark.sparkContext.accumulator(0)

    def count_tasks(batches):
        task_count.add(1)
        return batches

    df = (
        spark.range(0, 40, 1, 20)
        .mapInArrow(count_tasks, "id bigint")
        .withColumn("task", spark_partition_id())
    )
    JdbcDatabase(database.url, connections=2).replace(df, "wide")
    assert (
        task_count.value
        == database.read(spark, "wide").select("task").distinct().count()
        == 20
    )


@pytest.mark.parametrize("kind", ["jdbc", "folder"])
def test_append_inserts_only_missing_keys(spark, database, tmp_path, kind):
    target = database if kind == "jdbc" else FolderDatabase(str(tmp_path))
    for run, id_range in enumerate([(0, 3), (0, 3), (2, 5)]):
        target.append_missing(
            spark.range(*id_range).withColumn("run", lit(run)), "appended", "id"
        )
    assert sorted(target.read(spark, "appended").collect()) == [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 2),
        (4, 2),
    ]
    assert target.greatest(spark, "appended", "ID") == 4


def test_table_queries_use_configured_database_and_dedicated_tables(
    spark, small_data, tmp_path, monkeypatch
):
    monkeypatch.setenv("DATABASE_ADDRESS", str(tmp_path))
    storage.jdbc_sink(spark, small_data)
    storage.jdbc_scan(spark, small_data)
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "meterline_duration_cube",
        "meterline_log_copy",
    ]


def test_load_features_pushes_down_case_insensitive_projection(spark, database):
    database.replace(
        create_df(spark, [trip()] * 2).withColumn(silver.SPLIT_COLUMN, lit(7.0)),
        "trips",
    )
    features_df = training.load_features(
        spark, database, "trips", FeatureSpec(["Airport_fee"], ["RatecodeID"], "EXTRA")
    )
    assert list(map(tuple, features_df.collect())) == [(0.0, 1, 1.0)] * 2
    assert "fare_amount" not in get_physical_plan(features_df)


def test_jdbc_replace_rewrites_table_when_task_retry_duplicates_rows(
    spark, database, monkeypatch
):
    original_write = JdbcDatabase._write
    duplicate_flags = [True, False]
    monkeypatch.setattr(
        JdbcDatabase,
        "_write",
        lambda self, df, *args: original_write(
            self, df.union(df) if duplicate_flags.pop(0) else df, *args
        ),
    )
    database.replace(spark.range(5), "retried")
    assert database.read(spark, "retried").count() == 5
    duplicate_flags.append(True)
    with pytest.raises(RuntimeError, match="10 rows instead of 5"):
        database.replace(spark.range(5), "retried", attempts=1)


def test_database_config_is_read_from_environment():
    # These are dummy credentials.
    credentials = {"DATABASE_USER": "ann", "DATABASE_PASSWORD": "not-a-secret"}
    postgres = database_from_environment(
        {"DATABASE_HOST": "db", "DATABASE_NAME": "trips", **credentials}
    )
    assert postgres == JdbcDatabase(
        "jdbc:postgresql://db:5432/trips", "ann", "not-a-secret"
    )
    assert "not-a-secret" not in repr(postgres)
    assert database_from_environment(
        {"DATABASE_ADDRESS": "hdfs:///lake"}
    ) == FolderDatabase("hdfs:///lake")
    assert database_from_environment(credentials) is None
    assert (
        database_from_environment(
            {"DATABASE_ADDRESS": "jdbc:x", "DATABASE_CONNECTIONS": "64"}
        ).connections
        == 64
    )
    with pytest.raises(ValueError, match="DATABASE_NAME"):
        database_from_environment({"DATABASE_HOST": "db"})


def test_cluster_requires_shared_directory_config():
    spark_context = SimpleNamespace(
        master="local-cluster[2,1,1024]", getCheckpointDir=lambda: None
    )
    conf = {scratch.SHARED_FOLDER_SETTING: "hdfs:///shared"}
    assert (
        scratch.get_shared_root(SimpleNamespace(conf=conf, sparkContext=spark_context))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.get_shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_delete_materialized_removes_only_scratch_data(spark, tmp_path):
    scratch_df = scratch.materialize(spark.range(3))
    external_df = write_parquet(spark.range(3), tmp_path / "given")
    scratch_file = scratch_df.inputFiles()[0]
    scratch.delete_materialized(scratch_df, external_df)
    assert not files.exists(spark, scratch_file) and external_df.count() == 3
