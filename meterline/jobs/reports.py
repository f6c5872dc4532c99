"""Jobs that maintain pre-aggregated summaries, so reports do not need to rescan the trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from meterline.functions.numeric import to_hundredths
from meterline.operators.cleaning import with_calendar, with_validation_flags
from meterline.operators.lineage import LOAD_KEY, get_latest_loads
from meterline.operators.reports import mean_duration_from_totals
from meterline.operators.routes import summarise_daily_durations
from meterline.schemas import DURATION, INT, LINEAGE_SCHEMA, LONG, build_schema
from meterline.sources import files
from meterline.sources.incremental import ParquetTable
from meterline.sources.parquet import write_parquet

_GROUP_KEYS = ("pickuphour", "payment_type")
_LOAD_TOTALS_SCHEMA = build_schema(
    LINEAGE_SCHEMA,
    pickuphour=INT,
    payment_type=INT,
    trips=LONG,
    duration_hundredths=LONG,
)


def update_totals(loads: DataFrame, state_path: str) -> DataFrame:
    """Update the trip count and mean duration per hour and payment type from complete ``loads``, and return the report.

    The state table holds subtotals per load. The report sums only those of each file's latest load, so a reload
    supersedes the earlier load, and updates are idempotent and order-independent.
    """
    state_table = ParquetTable(
        loads.sparkSession, files.join(state_path, "load_totals"), _LOAD_TOTALS_SCHEMA
    )
    is_valid = col("in_silver")
    # Group rejected rows under null keys, so a load with no valid rows still supersedes the previous one.
    group_cols = [when(is_valid, col(name)).alias(name) for name in _GROUP_KEYS]
    state_table.append_new(
        with_calendar(with_validation_flags(loads))
        .groupBy(*LOAD_KEY, *group_cols)
        .agg(
            count_if(is_valid).alias("trips"),
            F.sum(when(is_valid, to_hundredths(col(DURATION)))).alias(
                "duration_hundredths"
            ),
        )
    )
    subtotals = state_table.read()
    latest_subtotals = subtotals.filter("trips > 0").join(
        get_latest_loads(subtotals), list(LOAD_KEY)
    )
    report = latest_subtotals.groupBy(*_GROUP_KEYS).agg(
        F.sum("trips").alias("total_trips"),
        mean_duration_from_totals().alias("avg_duration"),
    )
    return write_parquet(report, files.join(state_path, "report"))


def store_duration_summaries(silver: DataFrame, path: str) -> DataFrame:
    """Overwrite the duration histograms per pickup zone and date. Returns the written summaries."""
    return write_parquet(summarise_daily_durations(silver), path)
