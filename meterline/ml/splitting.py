"""Split data into training and test sets."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    conv,
    lit,
    md5,
    rand,
    substring,
    when,
)

from meterline.functions.temporal import wall_clock_text
from meterline.schemas import TRIP_KEY
from meterline.sources.scratch import materialize

SEED = 42
TRAIN, TEST = "train", "test"
HOLDOUT_WEIGHTS = {TRAIN: 0.8, TEST: 0.2}


def random_split(
    df: DataFrame, weights: Mapping[str, float] = HOLDOUT_WEIGHTS, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column, assigned at random in proportion to ``weights``, without a sort or shuffle.

    Assignments depend on row order and partitioning. Use :func:`materialize_split` if the splits are read
    separately, and :func:`keyed_split` if assignments must stay stable when the table is rewritten.
    """
    if not weights or min(weights.values()) < 0 or not any(weights.values()):
        raise ValueError(f"weights must be non-negative and not all zero: {weights}")
    *thresholds, total = accumulate(weights.values())
    split_index = sum(
        ((col("_draw") >= threshold / total).cast("int") for threshold in thresholds),
        lit(0),
    )
    return (
        df.withColumn("_draw", rand(seed))
        .withColumn("split", lit(list(weights))[split_index])
        .drop("_draw")
    )


def keyed_split(
    df: DataFrame, key: Sequence[str] = TRIP_KEY, train_pct: int = 80, seed: int = SEED
) -> DataFrame:
    """Add ``bucket`` (0 to 99) and ``split``, which depend only on the seed and the row's ``key``.

    The bucket is the first 32 bits of the MD5 of ``<seed>:<key joined by |>``, modulo 100, with wall-clock times
    truncated to whole seconds. Any engine can reproduce it.
    """
    key_parts = [
        wall_clock_text(name) if dtype == "timestamp_ntz" else col(name).cast("string")
        for name, dtype in df.select(*key).dtypes
    ]
    digest = md5(concat(lit(f"{seed}:"), concat_ws("|", *key_parts)))
    bucketed = df.withColumn(
        "bucket", (conv(substring(digest, 1, 8), 16, 10).cast("long") % 100).cast("int")
    )
    return bucketed.withColumn(
        "split", when(col("bucket") < train_pct, TRAIN).otherwise(TEST)
    )


@dataclass(frozen=True)
class Split:
    """A dataset with fixed ``split`` assignments. Every split except the test split is training data."""

    rows: DataFrame

    def part(self, name: str) -> DataFrame:
        """Return the rows of the named split."""
        return self.rows.filter(col("split") == name)

    @property
    def train(self) -> DataFrame:
        """The training set: all rows outside the test split."""
        return self.rows.filter(col("split") != TEST)

    @property
    def test(self) -> DataFrame:
        """The holdout set."""
        return self.part(TEST)


def materialize_split(
    df: DataFrame, weights: Mapping[str, float] = HOLDOUT_WEIGHTS, seed: int = SEED
) -> Split:
    """Materialize a random split, so that retries and recomputation cannot reassign rows.

    This also means that the source, which may be a database or the raw trips, is read only once.
    """
    return Split(materialize(random_split(df, weights, seed)))
