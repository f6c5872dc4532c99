from collections import Counter
from functools import cache, partial
from itertools import combinations

import numpy as np
import pytest
import regex

from meterline.llm import decontamination, queries
from meterline.llm.decontamination import (
    SpacedSeeds,
    benchmark_overlaps,
    flag_contamination,
)
from meterline.operators.joins import broadcast_if_small
from tests.llm.support import (
    collect_row_counts,
    create_documents_df,
    generate_text,
    read_table_rows,
)

BENCHMARK_TEXT = generate_text("item", 13)


def items(spark, texts):
    return create_documents_df(spark, list(enumerate(texts))).toDF("item_id", "text")


def replace_benchmark_words(positions):
    return " ".join(
        "other" if i in positions else word
        for i, word in enumerate(BENCHMARK_TEXT.split())
    )


@cache
def tokens(text):
    return np.array(
        [hash(token) for token in regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())]
    )


def overlaps(text, item_text):
    """Return whether the texts share a 13-gram with at most two token mismatches."""
    doc_tokens = tokens(text)
    item_tokens = tokens(item_text)
    if min(len(doc_tokens), len(item_tokens)) < 13:
        return False
    matches = (doc_tokens[:, None] == item_tokens).astype(np.int8)
    return bool(
        (
            sum(
                matches[i : len(doc_tokens) - 12 + i, i : len(item_tokens) - 12 + i]
                for i in range(13)
            )
            >= 11
        ).any()
    )


def test_query_matches_brute_force_on_sample_documents(spark, small_data):
    benchmark = [text for (text,) in read_table_rows(small_data, "benchmark", ["text"])]
    expected_counts = {
        doc_id: sum(overlaps(text, item) for item in benchmark)
        for doc_id, text in read_table_rows(small_data)
    }
    actual = collect_row_counts(
        queries.contamination(spark, small_data), "doc_id", "contaminated", "n_items"
    )
    assert any(expected_counts.values()) and actual == Counter(
        (doc_id, count > 0, count) for doc_id, count in expected_counts.items()
    )


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_flags_up_to_two_substitutions_but_not_three(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(
        decontamination,
        "broadcast_if_small",
        partial(broadcast_if_small, max_bytes=broadcast_bytes),
    )
    cases = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    rows = [
        (
            n,
            f"{generate_text(n, n % 3)} {replace_benchmark_words(positions)} {generate_text(-n, n % 2)}",
        )
        for n, positions in enumerate(cases)
    ]
    flagged_df = flag_contamination(
        create_documents_df(spark, rows), items(spark, [BENCHMARK_TEXT])
    )
    assert collect_row_counts(flagged_df, "doc_id", "contaminated") == Counter(
        (n, len(positions) < 3) for n, positions in enumerate(cases)
    )


def test_overlaps_report_token_offsets(spark):
    long_item_words = generate_text("long", 60).split()
    short_item = generate_text("short", 9)
    excerpt = " ".join([*long_item_words[20:35], "other", *long_item_words[36:50]])
    rows = [
        (1, excerpt.upper().replace(" ", ",\n")),
        (2, f"{generate_text('huge', 100_000)} {BENCHMARK_TEXT}"),
        (3, f"so {short_item}"),
        (4, short_item.rpartition(" ")[0] + " other"),
        (5, "too short"),
        (6, None),
    ]
    benchmark_df = items(
        spark,
        [" ".join(long_item_words), BENCHMARK_TEXT, short_item, "too short", "", None],
    )
    overlaps_df = benchmark_overlaps(
        create_documents_df(spark, rows), benchmark_df.union(benchmark_df)
    )
    assert collect_row_counts(overlaps_df) == Counter(
        [(1, 0, 0, 20, 30, 1), (2, 1, 100_000, 0, 13, 0), (3, 2, 1, 0, 9, 0)]
    )


def test_empty_benchmark_flags_no_documents(spark):
    flagged_df = flag_contamination(
        create_documents_df(spark, [(1, BENCHMARK_TEXT), (2, None)]), items(spark, [])
    )
    assert collect_row_counts(flagged_df.drop("text")) == Counter(
        [(1, False, 0, 0), (2, False, 0, 0)]
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask finds"):
        SpacedSeeds(masks=("1111111",))
