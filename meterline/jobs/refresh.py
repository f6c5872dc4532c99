"""End-to-end refreshes from raw files.

Each stage starts only after the previous one succeeds, reads its persisted output, and overwrites its own. An
interrupted refresh is therefore safe to rerun. The layers are written to the ``bronze``, ``silver`` and ``model``
subdirectories of one output directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from meterline.jobs import bronze, silver, training
from meterline.ml.boosting import DEFAULT_BOOSTING, Boosting
from meterline.ml.features import FeatureSpec
from meterline.operators.association import rank_by_target_correlation
from meterline.operators.cleaning import EXPLORATION_RULES, clean_trips
from meterline.schemas import RAW_FILE_SCHEMA
from meterline.sources import files
from meterline.sources.database import SILVER_TABLE, Database
from meterline.sources.parquet import read_parquet


def _layer_paths(output_dir: str) -> list[str]:
    return [files.join(output_dir, layer) for layer in ("bronze", "silver", "model")]


def refresh_all(
    spark: SparkSession,
    raw_path: str,
    output_dir: str,
    settings: Boosting = DEFAULT_BOOSTING,
) -> DataFrame:
    """Run the daily refresh of bronze, silver and the model. Returns each layer's row count and the holdout metrics."""
    bronze_path, silver_path, model_path = _layer_paths(output_dir)
    row_counts = {
        "raw_rows": read_parquet(spark, raw_path, RAW_FILE_SCHEMA).count(),
        "bronze_rows": bronze.ingest(spark, raw_path, bronze_path).count(),
    }
    metrics = training.train(
        silver.refresh_dataset(spark, bronze_path, silver_path),
        model_path,
        settings=settings,
    )
    return metrics.select(
        *(lit(count).cast("long").alias(name) for name, count in row_counts.items()),
        "*"
    )


def export_silver(
    spark: SparkSession,
    raw_path: str,
    output_dir: str,
    database: Database,
    table: str = SILVER_TABLE,
) -> DataFrame:
    """Refresh bronze and silver, then publish the silver dataset as a database table. Returns the table's rows."""
    bronze_path, silver_path, _ = _layer_paths(output_dir)
    bronze.ingest(spark, raw_path, bronze_path)
    silver.refresh_dataset(spark, bronze_path, silver_path)
    return silver.publish(spark, silver_path, database, table)


def explore_and_train(
    spark: SparkSession,
    raw_path: str,
    output_dir: str,
    num_features: int = 6,
    settings: Boosting = DEFAULT_BOOSTING,
) -> DataFrame:
    """Refresh bronze, select the numeric features most correlated with duration, then train and save a model on them.

    Returns the selected ``numeric_features``, strongest correlation first, and the holdout metrics.
    """
    bronze_path, _, model_path = _layer_paths(output_dir)
    bronze_df = bronze.ingest(spark, raw_path, bronze_path)
    ranking = rank_by_target_correlation(
        clean_trips(bronze_df, EXPLORATION_RULES), top=num_features
    )
    selected_features = [
        row.column_name
        for row in ranking.filter("selected").orderBy("strength_rank").collect()
    ]
    metrics = training.train(
        clean_trips(bronze_df),
        model_path,
        FeatureSpec(numeric=tuple(selected_features)),
        settings,
    )
    return metrics.select(lit(selected_features).alias("numeric_features"), "*")
