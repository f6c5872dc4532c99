"""Detect each file's license from its own notice, falling back to the nearest license file up the directory tree.

Passages are matched to templates by TF-IDF cosine similarity. A notice may be a header or a footer, so passages are
taken from the whole text: each line, each paragraph, each run of lines with license vocabulary, and the full text.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    sequence,
    split,
    struct,
    try_element_at,
    when,
)

from meterline.llm.arrays import (
    parent_indices,
    reduce_per_run,
    concat_ranges,
    run_offsets,
    split_words,
    to_struct_array,
    text_udf,
    to_byte_buffer,
)
from meterline.llm.corpus import stored
from meterline.llm.license_texts import TEMPLATES

LICENSE_FILE_PATTERN = r"(?i)^((un)?licen[cs]e|copying)([._-].*)?$"


class _Terms(NamedTuple):
    """Parallel arrays of each term's hash, text index and line number (cumulative across the batch)."""

    hashes: np.ndarray
    text: np.ndarray
    line: np.ndarray


def _extract_terms(texts: pa.Array) -> _Terms:
    """Tokenize texts into alphanumeric terms, lowercasing A to Z. Non-ASCII characters count as letters."""
    data, offsets = to_byte_buffer(texts)
    translation_table = bytes(
        byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
    ).lower()
    words = split_words(
        np.frombuffer(data.tobytes().translate(translation_table), np.uint8), offsets
    )
    return _Terms(
        words.hashes(),
        parent_indices(words.offsets),
        np.searchsorted(np.flatnonzero(data == 10), words.starts),
    )


def _lookup_term_ids(vocabulary: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return each term's index in the sorted vocabulary, or -1 if it is out of vocabulary."""
    indices = np.searchsorted(vocabulary, hashes) % len(vocabulary)
    return np.where(vocabulary[indices] == hashes, indices, -1)


def _count_terms(
    passage_ids: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count in-vocabulary terms as a sparse COO matrix of passage IDs, term IDs and counts, sorted by passage."""
    keys = np.sort((passage_ids << 32 | term_ids)[term_ids >= 0])
    offsets = run_offsets(keys)
    return *np.divmod(keys[offsets[:-1]], 2**32), np.diff(offsets)


def _iter_passage_offsets(
    terms: _Terms, in_vocabulary: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield term offsets for lines, paragraphs, runs of mostly in-vocabulary lines, and whole texts."""
    line_offsets = run_offsets(terms.text, terms.line)
    yield line_offsets
    yield run_offsets(terms.text, terms.line - parent_indices(line_offsets))
    yield run_offsets(
        terms.text,
        reduce_per_run(np.add, np.where(in_vocabulary, 1, -2), line_offsets) >= 0,
    )
    yield run_offsets(terms.text)


@dataclass(frozen=True)
class _Matcher:
    """An inverted index of the templates. ``postings`` holds each term's offset into ``templates`` and ``weights``."""

    licenses: list[str]
    vocabulary: np.ndarray
    idf: np.ndarray
    postings: np.ndarray
    templates: np.ndarray
    weights: np.ndarray
    norms: np.ndarray
    threshold: float

    def _matches(
        self, offsets: np.ndarray, term_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, closest template and cosine similarity of each passage that meets the threshold."""
        passage_ids, term_ids, counts = _count_terms(parent_indices(offsets), term_ids)
        tfidf = (1 + np.log(counts)) * self.idf[term_ids]
        vocab_sq_norms = np.bincount(passage_ids, tfidf**2, len(offsets) - 1)
        # Treat each out-of-vocabulary occurrence as a distinct term with a typical template weight.
        sq_norms = (
            vocab_sq_norms
            + (np.diff(offsets) - np.bincount(passage_ids, counts, len(offsets) - 1))
            * self._usual_weight() ** 2
        )
        # The in-vocabulary share of the norm is an upper bound on the cosine, which prunes nearly all ordinary text.
        is_candidate = (vocab_sq_norms >= self.threshold**2 * sq_norms)[passage_ids]
        candidates, row_indices = np.unique(
            passage_ids[is_candidate], return_inverse=True
        )
        starts = self.postings[term_ids[is_candidate]]
        stops = self.postings[term_ids[is_candidate] + 1]
        posting_indices = concat_ranges(starts, stops)
        n_templates = len(self.norms)
        products = (
            np.repeat(tfidf[is_candidate], stops - starts)
            * self.weights[posting_indices]
        )
        flat_indices = (
            np.repeat(row_indices, stops - starts) * n_templates
            + self.templates[posting_indices]
        )
        dot_products = np.bincount(
            flat_indices, products, len(candidates) * n_templates
        ).reshape(-1, n_templates)
        cosines = dot_products / self.norms / np.sqrt(sq_norms[candidates, None])
        is_match = cosines.max(1) >= self.threshold
        return (
            offsets[candidates[is_match]],
            cosines[is_match].argmax(1),
            np.minimum(cosines[is_match].max(1), 1),
        )

    def _usual_weight(self) -> float:
        return np.quantile(self.weights, 0.25)

    def best(self, texts: pa.Array) -> pa.Array:
        """Return the ``license`` and ``similarity`` of each text's best match.

        Matches are ranked by cosine similarity times template norm, so a full clause outranks a short phrase.
        """
        terms = _extract_terms(texts)
        term_ids = _lookup_term_ids(self.vocabulary, terms.hashes)
        matches = zip(
            *(
                self._matches(offsets, term_ids)
                for offsets in _iter_passage_offsets(terms, term_ids >= 0)
            )
        )
        starts, template_ids, cosines = map(np.concatenate, matches)
        licenses = [None] * len(texts)
        similarities = [None] * len(texts)
        for match in np.lexsort((-starts, cosines * self.norms[template_ids])):
            text_index = terms.text[starts[match]]
            licenses[text_index], similarities[text_index] = (
                self.licenses[template_ids[match]],
                cosines[match],
            )
        return to_struct_array(
            license=pa.array(licenses, pa.string()),
            similarity=pa.array(similarities, pa.float64()),
        )


def _known_terms(vocabulary: np.ndarray, texts: pa.Array) -> pa.Array:
    terms = _extract_terms(texts)
    text_ids, term_ids, _ = _count_terms(
        terms.text, _lookup_term_ids(vocabulary, terms.hashes)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(text_ids, np.arange(len(texts) + 1)).astype(np.int32), term_ids
    )


def _build_matcher(
    files: DataFrame, templates: Sequence[tuple[str, str]], threshold: float
) -> _Matcher:
    """Build a matcher with IDF weights from ``files``. Only each term's document frequency is collected."""
    terms = _extract_terms(pa.array([text for _, text in templates], pa.string()))
    if len(set(terms.text)) < max(len(templates), 1):
        raise ValueError("give at least one template, and a word in each")
    vocabulary, vocab_indices = np.unique(terms.hashes, return_inverse=True)
    file_terms = text_udf(partial(_known_terms, vocabulary), "array<bigint>")("text")
    # Append the sentinel term -1 to every file, so that its count is the total number of files.
    counts = (
        files.select(file_terms.alias("held"))
        .select(explode(array_append("held", -1)))
        .groupBy("col")
        .count()
    )
    doc_freq = np.zeros(len(vocabulary) + 1)
    for term_id, count in counts.collect():
        doc_freq[term_id] = count
    # Cap the IDF of terms in under 1% of files; otherwise a template's unused terms would outweigh the rest.
    idf = 1 + np.log(np.minimum((doc_freq[-1] + 1) / (doc_freq[:-1] + 1), 100))

    term_ids, template_ids, count = _count_terms(vocab_indices, terms.text)
    weights = (1 + np.log(count)) * idf[term_ids]
    postings = np.searchsorted(term_ids, np.arange(len(vocabulary) + 1))
    norms = np.sqrt(np.bincount(template_ids, weights**2))
    return _Matcher(
        [license_id for license_id, _ in templates],
        vocabulary,
        idf,
        postings,
        template_ids,
        weights,
        norms,
        threshold,
    )


def _find_nearest_licenses(scanned: DataFrame) -> DataFrame:
    """Return the nearest license file's match, as ``grant``, for each ``folder`` that has one in or above it."""
    license_info = struct("license", "similarity", "path")
    by_folder = scanned.filter("is_license_file").groupBy(
        col("folder").alias("ancestor")
    )
    licenses = stored(
        by_folder.agg(
            min_by(
                license_info, struct(-coalesce("similarity", lit(0)), license_info)
            ).alias("grant")
        )
    )
    folders = (
        scanned.select("folder")
        .distinct()
        .withColumn("names", array_remove(split("folder", "/"), ""))
    )
    ancestors = folders.withColumn(
        "depth", explode(sequence(lit(0), array_size("names")))
    )
    ancestors = ancestors.select(
        "folder",
        "depth",
        array_join(F.slice("names", 1, col("depth")), "/").alias("ancestor"),
    )
    return stored(
        ancestors.join(licenses, "ancestor")
        .groupBy("folder")
        .agg(max_by("grant", "depth").alias("grant"))
    )


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.7,
) -> DataFrame:
    """Resolve the license for each row of ``files`` (``doc_id``, slash-separated ``path``, ``text``).

    The result has ``doc_id``, ``path``, ``own_license`` (matched in the file's text with a cosine similarity of at
    least ``threshold``), ``license`` (``own_license``, falling back to the nearest license file in or above its
    folder), ``similarity``, ``inherited`` and ``source_path`` (the file that determined the license). A license file
    that matches no template still ends the search and leaves the license null. If a folder has several, the most
    similar is used, with ties broken by license ID. A null or empty text has no license of its own, and a null path
    inherits none. Duplicate rows get identical results, and other columns are ignored.
    """
    match_udf = text_udf(
        _build_matcher(files, templates, threshold).best,
        "license string, similarity double",
    )
    segments = F.filter(split("path", "/"), lambda segment: ~segment.isin("", "."))
    folder = array_join(
        F.slice(segments, 1, greatest(array_size(segments) - 1, lit(0))), "/"
    ).alias("folder")
    is_license_file = (
        try_element_at(segments, lit(-1))
        .rlike(LICENSE_FILE_PATTERN)
        .alias("is_license_file")
    )
    matched = files.select(
        "doc_id", "path", folder, is_license_file, match_udf("text").alias("match")
    )
    scanned = stored(matched.select("*", "match.*").drop("match"))

    has_own_license = col("license").isNotNull()
    resolved = when(has_own_license, struct("license", "similarity", "path")).otherwise(
        col("grant")
    )
    return scanned.join(_find_nearest_licenses(scanned), "folder", "left").select(
        "doc_id",
        "path",
        col("license").alias("own_license"),
        resolved["license"].alias("license"),
        resolved["similarity"].alias("similarity"),
        (~has_own_license & col("grant.license").isNotNull()).alias("inherited"),
        resolved["path"].alias("source_path"),
    )
