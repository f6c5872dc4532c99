import random
from collections import Counter
from itertools import combinations
from unittest import mock

import numpy as np
import pytest

from meterline.llm import jaccard_join, queries
from meterline.llm.components import connected_components
from meterline.llm.jaccard_join import Similarity, near_duplicate_groups, similar_pairs
from meterline.llm.repeated_keys import repeated_keys
from meterline.llm.voronoi import RegionConfig, metric_join, voronoi_cells
from tests.llm.support import (
    collect_row_counts,
    write_data_dir,
    replace_random_words,
    create_documents_df,
    generate_text,
    get_shuffle_columns,
    read_table_rows,
    stored_shuffles,
    generate_duplicate_corpus,
)


def get_shingles(text, shingle_size):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    )


def find_similar_pairs(sets, threshold_pct):
    pairs = combinations(
        sorted((node, elements) for node, elements in sets.items() if elements), 2
    )
    return {
        (a, b): len(x & y) / len(x | y)
        for (a, x), (b, y) in pairs
        if 100 * len(x & y) >= threshold_pct * len(x | y)
    }


def find_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def brute_force_clusters(rows, shingle_size, threshold_pct):
    shingle_sets = {doc_id: get_shingles(text, shingle_size) for doc_id, text in rows}
    component_ids = find_connected_components(
        shingle_sets, find_similar_pairs(shingle_sets, threshold_pct)
    )
    return Counter(
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id]) for doc_id, _ in rows
    )


def generate_near_duplicate_clusters():
    """Generate a dense cluster with outliers, a long chain of overlapping texts, and texts at the similarity threshold."""
    base_text = generate_text("base", 150)
    chain_words = generate_text("road", 500).split()
    boundary_words = generate_text("exact", 102, 10**9).split()
    texts = [replace_random_words(base_text, seed, seed % 7) for seed in range(70)]
    texts += [" ".join(chain_words[start : start + 120]) for start in range(0, 380, 5)]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:92]).upper(),
        " ".join(boundary_words[11:]),
    ]
    return list(zip(random.Random(0).sample(range(10_000), len(texts)), texts))


def test_query_matches_brute_force_on_sample_edge_case_and_duplicate_rows(
    spark, small_data, tmp_path
):
    rows = (
        generate_duplicate_corpus()
        + generate_near_duplicate_clusters()
        + [(20_000 + doc_id, text) for doc_id, text in read_table_rows(small_data)]
    )
    rows += [rows[0], rows[17], rows[40], (-1, "É a b"), (-2, "é a b")]
    assert collect_row_counts(
        queries.jaccard_components(spark, write_data_dir(tmp_path, rows))
    ) == brute_force_clusters(rows, 3, 90)


def test_unrelated_texts_and_exact_duplicates_emit_few_shingles_and_shuffle_once(spark):
    rows = [(doc_id, generate_text(min(doc_id, 80), 300)) for doc_id in range(100)] + [
        (100, replace_random_words(generate_text(0, 300), 0, 1))
    ]
    key_counts = []

    def repeated_keys_spy(texts_df, key_fn, *args, **kwargs):
        key_counts.extend(
            len(key_fn(batch)[0]) for batch in texts_df.toArrow().to_batches()
        )
        return repeated_keys(texts_df, key_fn, *args, **kwargs)

    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string")
    with mock.patch.object(
        jaccard_join, "repeated_keys", repeated_keys_spy
    ), stored_shuffles() as shuffle_columns:
        groups_df = near_duplicate_groups(docs_df, Similarity(3, 90))
    assert sum(key_counts) < 0.4 * 300 * len(rows)
    assert (
        sum(
            "text" in columns
            for columns in shuffle_columns + get_shuffle_columns(groups_df)
        )
        == 1
    )
    assert not any(
        {"digest", "elements"} <= set(columns) for columns in shuffle_columns
    )
    assert collect_row_counts(
        groups_df, "doc_id", "n_shingles", "component_id"
    ) == brute_force_clusters(rows, 3, 90)


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_groups_short_null_and_duplicate_rows_across_passes(spark, percent):
    texts = [
        None,
        None,
        "",
        " ",
        "one",
        "ONE",
        *(
            generate_text(n, num_words)
            for n in range(20)
            for num_words in (3, 4, 5, 10)
        ),
    ]
    rows = [*enumerate(texts), (0, None), (7, texts[7])]
    edge_case_rows = [(None, None), (None, "One"), (500, "one"), (500, "another")]
    groups_df = near_duplicate_groups(
        create_documents_df(spark, rows + edge_case_rows), Similarity(1, percent)
    )
    expected = brute_force_clusters(rows, 1, percent) + Counter(
        [(None, 0, None), (None, 1, 4), (500, 1, 4), (500, 1, 500)]
    )
    assert (
        collect_row_counts(groups_df, "doc_id", "n_shingles", "component_id")
        == expected
    )


def test_oversized_regions_produce_same_groups(spark):
    rows = generate_near_duplicate_clusters()
    groups_df = near_duplicate_groups(
        create_documents_df(spark, rows),
        Similarity(regions=RegionConfig(pivots=4, sets=12)),
    ).cache()
    assert collect_row_counts(
        groups_df, "doc_id", "n_shingles", "component_id"
    ) == brute_force_clusters(rows, 5, 80)
    assert groups_df.filter("is_first != (doc_id = component_id)").count() == 0


def test_returns_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = [*generate_near_duplicate_clusters(), (-1, None)]
    pairs_df, membership_df = similar_pairs(
        create_documents_df(spark, rows),
        Similarity(3, 90, RegionConfig(pivots=4, sets=25)),
    )
    shingle_sets = {doc_id: get_shingles(text, 3) for doc_id, text in rows}
    canonical_ids = {
        doc_id: min(
            other_id for other_id in shingle_sets if shingle_sets[other_id] == shingles
        )
        for doc_id, shingles in shingle_sets.items()
    }
    expected_pairs = find_similar_pairs(
        {doc_id: shingle_sets[doc_id] for doc_id in canonical_ids.values()}, 90
    )
    assert collect_row_counts(membership_df) == Counter(canonical_ids.items())
    assert collect_row_counts(pairs_df) == Counter(
        (*pair, similarity) for pair, similarity in expected_pairs.items()
    )


@pytest.mark.parametrize("percent", [30, 60])
def test_pivot_join_matches_brute_force_on_single_region(spark, percent):
    rng = random.Random(percent)
    sets = {
        node: frozenset(
            rng.sample(range(node // 2, node // 2 + 14), rng.randint(1, 12))
        )
        for node in range(150)
    }
    records = [
        (node, len(elements), sorted(elements), 0) for node, elements in sets.items()
    ]
    sets_df = spark.createDataFrame(
        records, "node bigint, size bigint, elements array<bigint>, region bigint"
    )
    signatures_df = sets_df.selectExpr("node", "explode(elements) as sign")
    pairs_df = metric_join(
        sets_df.drop("region"),
        sets_df.select("region", "node"),
        signatures_df,
        percent,
        True,
        RegionConfig(6, 60),
    )
    assert {
        (left, right): similarity for left, right, similarity in pairs_df.collect()
    } == find_similar_pairs(sets, percent)


def test_nearby_points_share_a_cell_with_low_replication():
    points = np.random.default_rng(0).random((400, 2)) * 4
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    cells = voronoi_cells(distances[:6], 0.1)
    assert (cells.T.astype(int) @ cells)[distances <= 0.1].all()
    assert cells.sum() < 1.4 * len(points)


def test_connected_components_on_path_and_star_graphs(spark):
    nodes = random.Random(0).sample(range(1000), 200)
    edges = [
        *zip(nodes[:40], nodes[1:41]),
        *((nodes[50], neighbor) for neighbor in nodes[50:150]),
        (nodes[160], nodes[161]),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "a bigint, b bigint")
    )
    assert collect_row_counts(components_df) == Counter(
        pair
        for pair in find_connected_components(nodes, edges).items()
        if pair[0] != pair[1]
    )
