"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

import json
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from meterline.llm.arrays import (
    from_byte_buffer,
    sizes_to_offsets,
    parent_indices,
    iter_slices,
    to_byte_buffer,
)
from meterline.llm.corpus import KEY, to_keyed_rows

_TOKEN_ID_DTYPE = np.dtype("<u4")
_SLICE_BYTES = 2**21
_WORD_CACHE_SIZE = 500_000

# Tokenizer config for lowercasing and word splitting that allows each word to be encoded independently.
_WORDWISE_STEPS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
# Punctuation that such a tokenizer always splits from a preceding letter.
_TRAILING_MARKS = b"!#$%&*,.:;?"


class _TextEncoder:
    """Encodes each text as a whole. Works with any tokenizer."""

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def ids(self, text: bytes) -> bytes:
        encoding = self.tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return np.array(encoding.ids, _TOKEN_ID_DTYPE).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of each text within them."""
        data, offsets = to_byte_buffer(
            pa.array(map(self.ids, texts.cast(pa.binary()).to_pylist()), pa.binary())
        )
        return data.view(_TOKEN_ID_DTYPE), offsets // _TOKEN_ID_DTYPE.itemsize


class _WordEncoder(_TextEncoder):
    """Produces the same token ids as ``_TextEncoder`` several times faster by caching each distinct word's ids."""

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__(tokenizer_json)
        self.model = self.tokenizer.model
        self.known: dict[bytes, bytes] = {}

    @staticmethod
    def suits(tokenizer_json: str) -> bool:
        config = json.loads(tokenizer_json)
        added_tokens = [token["content"].encode() for token in config["added_tokens"]]
        preserves_added_tokens = all(
            token.startswith(b"<") and not set(token) & set(_TRAILING_MARKS + b" \t\n")
            for token in added_tokens
        )
        return preserves_added_tokens and all(
            config[step] == expected for step, expected in _WORDWISE_STEPS.items()
        )

    def _learn(self, word: bytes) -> bytes:
        if not word.isalpha():
            ids = self.ids(word)
        elif word.islower():
            ids = np.array(
                [token.id for token in self.model.tokenize(word.decode())],
                _TOKEN_ID_DTYPE,
            ).tobytes()
        else:
            ids = self.known.get(word.lower()) or self._learn(word.lower())
        self.known[word] = ids
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self.known) > _WORD_CACHE_SIZE:
            self.known.clear()
        data, offsets = to_byte_buffer(texts)
        punct_idx = np.flatnonzero(np.isin(np.arange(256), list(_TRAILING_MARKS))[data])
        punct_idx = punct_idx[(data[punct_idx - 1] | 32) - np.uint8(ord("a")) < 26]
        spaced_texts = from_byte_buffer(
            np.insert(data, punct_idx, ord(" ")),
            offsets + np.searchsorted(punct_idx, offsets),
        )
        words = pc.ascii_split_whitespace(spaced_texts.view(pa.string()))
        dict_encoded = words.values.view(pa.binary()).dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array(
            [self.known.get(word) or self._learn(word) for word in distinct_words],
            pa.binary(),
        )
        data, offsets = to_byte_buffer(ids.take(dict_encoded.indices))
        return (
            data.view(_TOKEN_ID_DTYPE),
            offsets[words.offsets.to_numpy()] // _TOKEN_ID_DTYPE.itemsize,
        )


def _encode_pieces(
    batch: pa.RecordBatch, encoder: _TextEncoder, max_length: int, eos_id: int
) -> dict[str, object]:
    ids, offsets = encoder.encode(batch["text"])
    ids, offsets = np.insert(ids, offsets[1:], eos_id), offsets + np.arange(
        len(offsets)
    )
    piece_offsets = sizes_to_offsets(-(-np.diff(offsets) // max_length))
    rows = parent_indices(piece_offsets)
    piece_idx = np.arange(len(rows)) - piece_offsets[rows]
    boundaries = np.append(offsets[rows] + piece_idx * max_length, len(ids))
    return {
        **{name: batch[name].take(rows) for name in KEY},
        "piece": piece_idx.astype(np.int32),
        "start": piece_idx * max_length,
        "length": np.diff(boundaries),
        "ids_crc32": np.array(
            [
                zlib.crc32(ids[start:stop])
                for start, stop in zip(boundaries, boundaries[1:])
            ],
            np.int64,
        ),
        "ids": pa.ListArray.from_arrays(
            boundaries.astype(np.int32), ids.view(np.int32)
        ),
    }


def token_pieces(
    docs: DataFrame, tokenizer_file: str, max_length: int, eos_id: int, with_ids: bool
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and return one row per piece of at most ``max_length`` tokens.

    Each row has the document key, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if ``with_ids`` is set, ``ids``.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder_cls = _WordEncoder if _WordEncoder.suits(tokenizer_json) else _TextEncoder

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in (
            input_batch[row_slice]
            for input_batch in batches
            for row_slice in iter_slices(input_batch["text"], _SLICE_BYTES)
        ):
            encoder = encoder or encoder_cls(tokenizer_json)
            pieces = pa.record_batch(_encode_pieces(batch, encoder, max_length, eos_id))
            yield pieces if with_ids else pieces.drop_columns("ids")

    schema = "id bigint, variant bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    return (
        to_keyed_rows(docs)
        .select(*KEY, "text")
        .mapInArrow(
            tokenize_batches, f"{schema}, ids array<int>" if with_ids else schema
        )
    )
