"""Bin-pack documents into as few training sequences as possible, splitting only those longer than a sequence."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, collect_list, expr, sort_array, struct
from pyspark.sql.types import LongType, StructField, StructType

from meterline.llm.arrays import sizes_to_offsets
from meterline.llm.configurations import Configuration, plan_sequences
from meterline.llm.corpus import KEY, to_doc_id, stored
from meterline.llm.tokens import token_pieces
from meterline.operators.ordering import number_rows
from meterline.session import create_small_dataframe
from meterline.sources.scratch import delete_materialized

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "pieces",
    "copies",
    "first_sequence",
    "first_offset",
)
_SLOTS_SCHEMA = StructType([StructField(name, LongType()) for name in _SLOT_COLUMNS])


def _build_slots(
    plan: dict[Configuration, int], length_counts: np.ndarray
) -> list[tuple[int, ...]]:
    """For each configuration and piece length, map a range of pieces (ranked by length) to sequences and offsets."""
    slots = []
    next_rank = sizes_to_offsets(length_counts).tolist()
    sequence_id = 0
    for configuration, n_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, copies in configuration:
            slots.append(
                (
                    length,
                    next_rank[length],
                    copies * n_sequences,
                    copies,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += copies * n_sequences
            offset += copies * length
        sequence_id += n_sequences
    return slots


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 0,
    with_ids: bool = True,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per document piece.

    Each document is encoded with the ``tokenizers`` file and terminated with ``end_id``; a null or empty text yields
    only that token. Only documents longer than ``capacity`` are split, into full pieces and a remainder. The result
    has ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``, ``ids_crc32`` (over
    the token IDs as little-endian 32-bit integers), ``sequence_id`` and ``offset`` (both contiguous from 0), and
    ``ids`` if ``with_ids`` is set. Every row is packed, including duplicates, and other columns are ignored.

    Only the length histogram is collected and only the packing plan is broadcast; ``capacity`` bounds the size of both.
    """
    if capacity < 1:
        raise ValueError(f"a sequence must hold at least one id, not {capacity}")
    pieces = stored(token_pieces(docs, tokenizer_file, capacity, end_id, with_ids))
    length_counts = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        length_counts[length] = count
    slots = create_small_dataframe(
        docs.sparkSession,
        _build_slots(plan_sequences(length_counts), length_counts),
        _SLOTS_SCHEMA,
    )

    ranked = number_rows(pieces, ["length", *KEY, "piece"], "rank")
    delete_materialized(pieces)
    with_slots = ranked.join(broadcast(slots), "length").withColumn(
        "place", expr("rank - 1 - first_rank")
    )
    return with_slots.filter("place >= 0 and place < pieces").select(
        to_doc_id().alias("doc_id"),
        "piece",
        "start",
        "length",
        "ids_crc32",
        expr("first_sequence + place div copies").alias("sequence_id"),
        expr("first_offset + place % copies * length").alias("offset"),
        *(["ids"] if with_ids else []),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the packed pieces' ``ids`` per ``sequence_id``, with the pieces' start offsets as ``boundaries``."""
    pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.selectExpr(
        "sequence_id", "flatten(pieces.ids) as ids", "pieces.offset as boundaries"
    )
