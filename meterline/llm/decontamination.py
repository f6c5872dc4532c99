"""Detect benchmark passages in training documents using spaced seeds, which tolerate word substitutions.

A seed is the hash of the tokens at a mask's 1 positions, so a substitution at a 0 position leaves it unchanged.
Benchmark seeds are joined to document seeds, and each hit is then verified by comparing the surrounding tokens.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from meterline.llm.corpus import (
    KEY,
    to_doc_id,
    array_indices,
    to_keyed_rows,
    let,
    restore_columns,
    stored,
    join_findings,
)
from meterline.operators.joins import broadcast_if_small
from meterline.sources.scratch import delete_materialized, materialize


@dataclass(frozen=True)
class SpacedSeeds:
    """Matching parameters: an overlap is ``window`` aligned tokens with at most ``substitutions`` mismatches.

    The masks must be lossless: for any substitution positions, some mask must fit in the window and skip them all.
    """

    masks: tuple[str, ...] = ("11111101", "11110111", "11001001111")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self) -> None:
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatch_positions in combinations(range(self.window), self.substitutions):
            if not any(
                placement.isdisjoint(mismatch_positions) for placement in placements
            ):
                raise ValueError(
                    f"no mask finds an overlap with substitutions at {mismatch_positions}"
                )


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


def _tokenize(text: str) -> Column:
    """Split text into lowercase alphanumeric tokens, so that matching ignores case and punctuation."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _extract_seeds(
    texts: DataFrame, text: str, key: list[str], masks: tuple[str, ...]
) -> DataFrame:
    """Return one ``seed`` row for each token ``position`` and each mask that fits there."""
    hashed = texts.select(
        *key, transform(_tokenize(text), lambda token: xxhash64(token)).alias("hashes")
    )
    exploded = hashed.select(
        *key, "hashes", posexplode_outer("hashes").alias("position", "token")
    )
    position = col("position")

    def compute_seed(mask_index: int, mask: str) -> Column:
        seed_hash = xxhash64(
            lit(mask_index),
            *(get("hashes", position + offset) for offset in _mask_offsets(mask)),
        )
        return when(position + len(mask) <= size("hashes"), seed_hash)

    seed_col = explode(
        array(
            *(compute_seed(mask_index, mask) for mask_index, mask in enumerate(masks))
        )
    )
    return exploded.select(*key, "position", seed_col.alias("seed")).filter(
        "seed is not null"
    )


def _find_seed_hits(rows: DataFrame, items: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Collect, per document, each item and ``shift`` with matching seeds, and the item's first and last hit."""
    seed_index = materialize(
        _extract_seeds(items, "item_text", ["item"], seeds.masks).withColumnRenamed(
            "position", "at"
        )
    )
    matches = _extract_seeds(rows, "text", KEY, seeds.masks).join(
        broadcast_if_small(seed_index), "seed"
    )
    by_alignment = matches.groupBy(
        *KEY, "item", (col("position") - col("at")).alias("shift")
    )
    ranges = by_alignment.agg(F.min("at").alias("first"), F.max("at").alias("last"))
    hits = stored(
        ranges.groupBy(*KEY).agg(
            collect_list(struct("item", "shift", "first", "last")).alias("hits")
        )
    )
    delete_materialized(seed_index)
    return hits


def _find_overlaps(
    rows: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    items = benchmark.select(
        xxhash64("item_id", "text").alias("item"),
        "item_id",
        col("text").alias("item_text"),
    )
    items = items.filter("item_text is not null").distinct()

    def extract_context(tokens: Column, hit: Column) -> Column:
        """Return the document tokens of all windows containing a hit, and their start position in the item."""
        start = greatest(hit["first"] - seeds.window, -hit["shift"], lit(0))
        context_tokens = F.slice(
            tokens, start + hit["shift"] + 1, hit["last"] + seeds.window - start
        )
        return struct(
            hit["item"].alias("item"),
            hit["shift"].alias("shift"),
            start.alias("at"),
            context_tokens.alias("seen"),
        )

    contexts = let(
        _tokenize("text"),
        lambda tokens: transform("hits", lambda hit: extract_context(tokens, hit)),
    )
    candidates = (
        join_findings(rows, _find_seed_hits(rows, items, seeds))
        .select(*KEY, inline(contexts))
        .join(items, "item")
    )

    def verify_overlap(item_tokens: Column) -> Column:
        """Return the span from the first to the last matching window as a one-element array, or null if none match."""
        window = least(size(item_tokens), lit(seeds.window))
        max_mismatches = when(window == seeds.window, seeds.substitutions).otherwise(0)
        aligned_tokens = F.slice(item_tokens, col("at") + 1, size("seen"))
        mismatch_flags = transform(
            aligned_tokens,
            lambda token, index: (token != col("seen")[index]).cast("int"),
        )

        def find_span(mismatches: Column) -> Column:
            def count_mismatches(start: Column, length: Column) -> Column:
                return aggregate(
                    F.slice(mismatches, start + 1, length),
                    lit(0),
                    lambda acc, x: acc + x,
                )

            def build_span(starts: Column) -> Column:
                start = starts[0]
                length = array_max(starts) - starts[0] + window
                span = struct(
                    start.alias("skipped"),
                    length.alias("n_tokens"),
                    count_mismatches(start, length).alias("swaps"),
                )
                return when(size(starts) > 0, array(span))

            def is_match(start: Column) -> Column:
                return (start + window <= size(mismatches)) & (
                    count_mismatches(start, window) <= max_mismatches
                )

            return let(F.filter(array_indices(mismatches), is_match), build_span)

        return let(mismatch_flags, find_span)

    item_start = col("at") + col("skipped")
    overlaps = candidates.select(
        "*", inline(let(_tokenize("item_text"), verify_overlap))
    )
    start_cols = [
        (item_start + col("shift")).alias("doc_start"),
        item_start.alias("item_start"),
    ]
    return overlaps.select(
        *KEY, "item_id", *start_cols, "n_tokens", col("swaps").alias("n_substituted")
    ).distinct()


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per document, benchmark item and alignment at which they overlap.

    ``benchmark`` has ``item_id`` and ``text``. The result has ``doc_id``, ``item_id``, ``doc_start`` and
    ``item_start`` (zero-based token offsets), ``n_tokens`` and ``n_substituted``. Items shorter than the window must
    match exactly and in full. Items shorter than every mask are considered too common and never match.
    """
    overlaps = _find_overlaps(to_keyed_rows(docs), benchmark, seeds)
    return overlaps.select(to_doc_id().alias("doc_id"), *overlaps.drop(*KEY).columns)


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` (the number of overlapping items) and ``longest_overlap`` to every row.

    Null or empty texts are never flagged. Duplicate items count once, items without text are ignored,
    and an empty benchmark flags nothing. Other columns are passed through; duplicate rows get identical results.
    """
    rows = to_keyed_rows(docs)
    per_item = (
        _find_overlaps(rows, benchmark, seeds)
        .groupBy(*KEY, "item_id")
        .agg(F.max("n_tokens").alias("n_tokens"))
    )
    summary = stored(
        per_item.groupBy(*KEY).agg(
            count("*").alias("n_items"), F.max("n_tokens").alias("longest")
        )
    )
    return restore_columns(
        join_findings(rows, summary, "left"),
        docs,
        contaminated=col("n_items").isNotNull(),
        n_items=coalesce("n_items", lit(0)),
        longest_overlap=coalesce("longest", lit(0)),
    )
