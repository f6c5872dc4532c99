import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from meterline.llm import queries
from meterline.llm.configurations import plan_sequences, solve_relaxation
from meterline.llm.packing import assemble_sequences, pack_documents
from tests.llm.support import (
    collect_row_counts,
    write_data_dir,
    create_documents_df,
    read_table_rows,
    generate_duplicate_corpus,
)


def compute_expected_chunks(rows, tokenizer_file, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), zlib.crc32(
                np.array(chunk, "<u4").tobytes()
            )


def get_sequence_lengths(packed_df):
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_df.collect(), key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return list(sequence_lengths.values())


def build_length_histogram(lengths, capacity):
    return np.bincount(lengths, minlength=capacity + 1)


def test_query_matches_reference_tokenizer_and_packs_near_optimally(
    spark, small_data, tmp_path
):
    fragments = [
        *"aZ'sé É́ΣİJ̌.,!?|<>\n\t\x00\x1c\x85   7🚕中ßÿµ×",
        "<|endoftext|>",
        "'RE",
        "word",
        " ",
    ]
    rng = random.Random(0)
    rows = read_table_rows(small_data) + generate_duplicate_corpus()
    rows += [(500 + n, "".join(rng.choices(fragments, k=n))) for n in range(300)]
    rows += [rows[0], (None, "no id")]
    packed_df = queries.packed_pieces(spark, write_data_dir(tmp_path, rows))
    assert collect_row_counts(packed_df.drop("sequence_id", "offset")) == Counter(
        compute_expected_chunks(rows, queries.tokenizer_file(), 2048)
    )
    sequence_lengths = get_sequence_lengths(packed_df)
    assert (
        max(sequence_lengths) <= 2048
        and len(sequence_lengths) <= math.ceil(sum(sequence_lengths) / 2048) + 1
    )


def test_packed_sequences_round_trip_with_custom_tokenizer(spark, small_data):
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    eos_token_id = 50256
    rows = [
        *read_table_rows(small_data)[:30],
        (-1, ""),
        (-2, " a" * 63),
        (-3, " a" * 64),
    ]
    packed_df = pack_documents(
        create_documents_df(spark, rows),
        tokenizer_file,
        capacity=64,
        end_id=eos_token_id,
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    token_ids_by_doc = defaultdict(list)
    for row in sorted(packed_df.collect(), key=lambda row: row.piece):
        assert row.offset in sequences[row.sequence_id].boundaries
        token_ids_by_doc[row.doc_id] += sequences[row.sequence_id].ids[
            row.offset : row.offset + row.length
        ]
    tokenizer = Tokenizer.from_file(tokenizer_file)
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    } == dict(rows)
    assert {token_ids[-1] for token_ids in token_ids_by_doc.values()} == {
        eos_token_id
    } and max(get_sequence_lengths(packed_df)) == 64


def test_lp_relaxation_finds_optimum_missed_by_best_fit_decreasing():
    # Best-fit decreasing needs 11,000 sequences for this input.
    demand = (
        build_length_histogram([51] * 6 + [27] * 6 + [26] * 6 + [23] * 12, 100) * 1000
    )
    assert sum(solve_relaxation(demand).values()) == pytest.approx(9000, rel=0.002)
    assert sum(plan_sequences(demand).values()) <= 9005


@pytest.mark.parametrize("pieces", [0, 1, 300, 10**6])
def test_plan_meets_demand_exactly_and_stays_near_lower_bound(pieces):
    demand = build_length_histogram(
        np.random.default_rng(0).lognormal(3.8, 0.8, pieces).astype(int) % 256 + 1, 256
    )
    plan = plan_sequences(demand)
    packed_counts = np.zeros_like(demand)
    for configuration, count in plan.items():
        lengths = np.repeat(*zip(*configuration))
        assert lengths.sum() <= 256
        packed_counts += count * build_length_histogram(lengths, 256)
    assert (packed_counts == demand).all()
    assert sum(plan.values()) <= 1.001 * demand @ np.arange(257) / 256 + 2
