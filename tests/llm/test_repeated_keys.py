import random
from collections import defaultdict

import numpy as np
import pytest

from meterline.llm.repeated_keys import BucketConfig, repeated_keys


def get_covered_positions(runs):
    return {position for run in runs for position in range(run.start, run.stop)}


@pytest.mark.parametrize(
    "sizes", [BucketConfig(), BucketConfig(entries=100, fan_out=3)]
)
def test_repeats_and_first_occurrences_match_brute_force(spark, sizes):
    """Cover a hot key with a third of the entries, keys that share only their first word, and duplicate rows."""
    rng = random.Random(0)
    key_lists = [
        [rng.randrange(3000) * (rng.random() > 1 / 3) for _ in range(rng.randrange(60))]
        for _ in range(90)
    ]
    rows = [
        (index // 2 - 20, index % 2 * -7, " ".join(map(str, keys)))
        for index, keys in enumerate(key_lists)
    ]

    def extract_keys(batch):
        key_arrays = [
            np.array(text.split(), np.uint64) for text in batch["text"].to_pylist()
        ]
        keys = np.concatenate(key_arrays)
        counts = [len(row_keys) for row_keys in key_arrays]
        positions = np.concatenate([np.arange(count) for count in counts])
        return (
            np.repeat(np.arange(len(key_arrays)), counts),
            positions,
            [keys % 500, keys // 500],
        )

    occurrences_by_key = defaultdict(list)
    for (doc_id, variant, _), keys in zip(rows, key_lists):
        for position, key in enumerate(keys):
            occurrences_by_key[key].append((doc_id, variant, position))
    expected_repeats = {
        occurrence
        for occurrences in occurrences_by_key.values()
        if len(occurrences) > 1
        for occurrence in occurrences
    }

    df = spark.createDataFrame(
        rows + rows[:40], "id bigint, variant bigint, text string"
    )
    actual = repeated_keys(df, extract_keys, 2700, exact=True, sizes=sizes).collect()
    assert {
        (*row[:2], position)
        for row in actual
        for position in get_covered_positions(row.repeated)
    } == expected_repeats
    first_occurrences = set(map(min, occurrences_by_key.values()))
    assert {
        (*row[:2], position)
        for row in actual
        for position in get_covered_positions(row.later)
    } == expected_repeats - first_occurrences
    assert sum(row.n_repeated for row in actual) == len(expected_repeats)
