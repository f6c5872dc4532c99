"""Feature drift metrics comparing new trips and requests with a model's training data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, greatest, lit, log, when

from meterline.functions.numeric import percent
from meterline.operators.joins import lookup_join
from meterline.operators.ordering import running_total
from meterline.operators.reshape import melt, with_slot_names, slot_name


def compute_population_stability(
    baseline: DataFrame,
    current: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    bins: int = 10,
    min_share: float = 0.0001,
) -> DataFrame:
    """Compute the population stability index (``psi``) per feature. Return no rows if either input is empty.

    Categorical features get one bin per category, and numeric features are binned at the baseline's exact quantiles.
    Bins are derived from cumulative baseline counts, so each input is scanned once and no bin edge lookup is needed.
    """
    features = [*numeric, *categorical]

    def count_feature_values(df: DataFrame, count_col: str) -> DataFrame:
        return (
            melt(df, features).groupBy("slot", "value").agg(count("*").alias(count_col))
        )

    count_aggs = [F.sum("old").alias("old"), F.sum("new").alias("new")]
    combined_df = count_feature_values(baseline, "old").unionByName(
        count_feature_values(current, "new"), allowMissingColumns=True
    )
    counts_df = (
        combined_df.fillna(0, ["old", "new"]).groupBy("slot", "value").agg(*count_aggs)
    )
    cumulative_df = running_total(counts_df, col("old"), ["value"], ["slot"]).filter(
        "group_total > 0"
    )

    quantile_bin = expr(
        f"least({bins - 1}, ({bins} * (running_total - old)) div group_total)"
    )
    bin_key = when(col("slot") < len(numeric), quantile_bin).otherwise(col("value"))
    binned_df = cumulative_df.groupBy("slot", bin_key.alias("bin")).agg(*count_aggs)
    feature_totals_df = binned_df.groupBy("slot").agg(
        F.sum("old").alias("old_total"), F.sum("new").alias("new_total")
    )

    old_share, new_share = (
        greatest(col(side) / col(f"{side}_total"), lit(min_share))
        for side in ("old", "new")
    )
    return (
        binned_df.join(broadcast(feature_totals_df.filter("new_total > 0")), "slot")
        .groupBy("slot")
        .agg(
            count("*").cast("int").alias("bins"),
            F.sum((new_share - old_share) * log(new_share / old_share)).alias("psi"),
        )
        .select(slot_name(features).alias("feature"), "bins", "psi")
    )


def compute_feature_coverage(
    requests: DataFrame,
    training: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
) -> DataFrame:
    """Count ``requests`` per feature with a value outside the training range or an unseen category."""
    features = [*numeric, *categorical]
    # A numeric feature has one training range; a categorical feature has a single-point range per category.
    code = when(col("slot") >= len(numeric), col("value")).otherwise(0.0).alias("code")
    range_aggs = [F.min("value").alias("low"), F.max("value").alias("high")]
    training_ranges_df = melt(training, features).groupBy("slot", code).agg(*range_aggs)
    request_counts_df = (
        melt(requests, features)
        .groupBy("slot", "value")
        .agg(count("*").alias("requests"))
        .select("*", code)
    )

    out_of_range_count = when(expr("value between low and high"), 0).otherwise(
        col("requests")
    )
    summary_df = (
        lookup_join(request_counts_df, training_ranges_df, ["slot", "code"], "left")
        .groupBy("slot")
        .agg(
            F.sum("requests").alias("valid_requests"),
            F.sum(out_of_range_count).alias("outside_requests"),
        )
    )
    coverage_df = with_slot_names(
        summary_df, features, "feature", zero=["valid_requests", "outside_requests"]
    )
    return coverage_df.withColumn(
        "outside_pct", percent(col("outside_requests"), col("valid_requests"))
    )
