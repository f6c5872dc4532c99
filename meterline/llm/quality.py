"""Score document quality with a linear-chain conditional random field (CRF) over lines.

Each line is labelled good or bad. Its emission score is a weighted sum of its own features and those of the previous
and next lines, and a transition score couples adjacent labels. Forward-backward gives each line's probability of being
good, and the document score is the mean of these probabilities, weighted by line length.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from meterline.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    split_words,
    to_struct_array,
    text_udf,
    to_byte_buffer,
    window_hashes,
)
from meterline.llm.corpus import to_keyed_rows, restore_columns

# Byte classes whose per-line fractions are used as features: uppercase letters, digits, punctuation, other symbols.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"",
    b"!#$%&()*+-/<=>?@[\\]^_`{|}~",
)
_SENTENCE_ENDS = b".?!\"'"
_NUM_FEATURES = len(_BYTE_CLASSES) + 9


class _LineFeatures(NamedTuple):
    """The feature vector and length of each non-blank line, with offsets delimiting each text's lines."""

    features: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def _extract_line_features(texts: pa.Array) -> _LineFeatures:
    data, offsets = to_byte_buffer(texts)
    words = split_words(data, offsets)
    doc_idx = parent_indices(words.offsets)
    line_offsets = run_offsets(
        doc_idx, np.searchsorted(np.flatnonzero(data == ord("\n")), words.starts)
    )
    first = line_offsets[:-1]
    last = line_offsets[1:] - 1
    line_idx = parent_indices(line_offsets)
    hashes = words.hashes()
    word_lengths = words.stops - words.starts
    word_counts = np.diff(line_offsets)
    byte_counts = np.add.reduceat(word_lengths, first)

    def word_fraction(selected: np.ndarray) -> np.ndarray:
        return np.bincount(line_idx[selected], minlength=len(word_counts)) / word_counts

    def find_duplicates(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
        """Return the indices of words whose value already occurred in the same group."""
        bits = len(group_ids).bit_length()
        group_keys = (values >> bits) + group_ids[: len(values)].astype(np.uint64)
        # Pack the word index into the low bits so that a single sort orders by value, then by index.
        keys, indices = np.divmod(
            np.sort((group_keys << bits) + np.arange(len(values), dtype=np.uint64)),
            1 << bits,
        )
        return indices[1:][keys[1:] == keys[:-1]].astype(np.int64)

    classes = np.zeros(256, np.uint8)
    for class_id, members in enumerate(_BYTE_CLASSES, 1):
        classes[list(members)] = class_id
    classes = classes[data]
    starts = words.starts[first]
    repeated_trigrams = find_duplicates(window_hashes(hashes, 3), doc_idx)
    columns = [
        np.log(word_counts),
        np.log(byte_counts / word_counts),
        *(
            np.add.reduceat(classes == i + 1, starts, dtype=np.int32) / byte_counts
            for i in range(len(_BYTE_CLASSES))
        ),
        word_fraction(word_lengths == 1),
        word_fraction((word_lengths == 2) | (word_lengths == 3)),
        word_fraction(find_duplicates(hashes, line_idx)),
        word_fraction(
            repeated_trigrams[
                doc_idx[repeated_trigrams] == doc_idx[repeated_trigrams + 2]
            ]
        ),
        word_fraction(
            np.flatnonzero(
                (hashes[1:] == hashes[:-1]) & (line_idx[1:] == line_idx[:-1])
            )
        ),
        classes[starts] == 1,
        np.isin(data[words.stops[last] - 1], list(_SENTENCE_ENDS)),
    ]
    return _LineFeatures(
        np.column_stack(columns),
        words.stops[last] - starts,
        np.searchsorted(first, words.offsets),
    )


def _add_context_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append log-length interaction terms and the adjacent lines' features, zero-padded at chain boundaries."""
    prev_features = np.roll(features, 1, 0)
    next_features = np.roll(features, -1, 0)
    non_empty = np.diff(offsets) > 0
    prev_features[offsets[:-1][non_empty]] = next_features[
        offsets[1:][non_empty] - 1
    ] = 0
    return np.hstack(
        [features, features * features[:, :1], prev_features, next_features]
    )


def forward_backward(
    emissions: np.ndarray, coupling: float, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each line's forward and backward messages as log odds of the "good" label.

    A label sequence scores the sum of ``emissions`` over its good lines, minus ``coupling`` per label change. The
    computation is vectorized across chains, advancing one line per step.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths)
    first_lines = offsets[:-1][order]
    last_lines = offsets[1:][order] - 1
    active_counts = np.searchsorted(
        -lengths[order], -np.arange(1, lengths.max(initial=0))
    )
    forward, backward = np.zeros((2, len(emissions)))
    for messages, positions, direction in (
        (forward, first_lines, 1),
        (backward, last_lines, -1),
    ):
        for count in active_counts:
            positions = positions[:count]
            belief = messages[positions] + emissions[positions]
            positions = positions + direction
            messages[positions] = np.logaddexp(belief, -coupling) - np.logaddexp(
                belief - coupling, 0
            )
    return forward, backward


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


@dataclass(frozen=True)
class QualityModel:
    """A CRF with line and context feature ``weights``, a ``bias`` towards good, and adjacent-label ``coupling``."""

    weights: tuple[float, ...] = (0.0,) * (4 * _NUM_FEATURES)
    bias: float = 0.0
    coupling: float = 0.0

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``score`` and the probability that each of its non-blank ``lines`` is good."""
        lines = _extract_line_features(texts)
        emissions = (
            np.einsum(
                "ij,j",
                _add_context_features(lines.features, lines.offsets),
                self.weights,
            )
            + self.bias
        )
        probs = _sigmoid(
            sum(forward_backward(emissions, self.coupling, lines.offsets), emissions)
        )
        sum_per_text = partial(
            np.bincount, parent_indices(lines.offsets), minlength=len(texts)
        )
        score = sum_per_text(probs * lines.lengths) / np.maximum(
            sum_per_text(lines.lengths), 1
        )
        return to_struct_array(
            score=score,
            lines=pa.ListArray.from_arrays(lines.offsets.astype(np.int32), probs),
        )


def _loss(
    inputs: np.ndarray, good: np.ndarray, offsets: np.ndarray, values: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the chains' negative log likelihood and its gradient. ``values`` holds the weights, then the coupling."""
    emissions = inputs @ values[:-1]
    coupling = values[-1]
    forward, backward = forward_backward(emissions, coupling, offsets)
    edges = np.setdiff1d(np.arange(len(good)), offsets[1:] - 1, assume_unique=True)
    belief = forward + emissions
    log_partition = (
        np.logaddexp(belief[edges] - coupling, 0).sum()
        + np.logaddexp(belief[offsets[1:] - 1], 0).sum()
    )
    label_changes = np.count_nonzero(good[edges] != good[edges + 1])

    left = belief[edges]
    right = (backward + emissions)[edges + 1]
    expected_changes = _sigmoid(
        np.logaddexp(left, right) - coupling - np.logaddexp(left + right, 0)
    ).sum()
    gradient = np.append(
        (_sigmoid(belief + backward) - good) @ inputs, label_changes - expected_changes
    )
    return log_partition - emissions @ good + coupling * label_changes, gradient


def _minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_params: int,
    penalty: float,
) -> np.ndarray:
    """Return the parameters that minimize ``loss_fn`` plus an L2 penalty, using BFGS with backtracking line search."""

    def regularized_loss(values: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = loss_fn(values)
        return loss + penalty * values @ values / 2, gradient + penalty * values

    params = np.zeros(num_params)
    inv_hessian = np.eye(num_params)
    loss, gradient = regularized_loss(params)
    for _ in range(150):
        step = -inv_hessian @ gradient
        step /= max(np.linalg.norm(step), 1)
        if -step @ gradient < 1e-3:
            break
        while (trial := regularized_loss(params + step))[
            0
        ] > loss + 1e-4 * step @ gradient:
            step /= 2
        grad_delta = trial[1] - gradient
        projection = np.eye(num_params) - np.outer(step, grad_delta) / (
            step @ grad_delta
        )
        inv_hessian = projection @ inv_hessian @ projection.T + np.outer(step, step) / (
            step @ grad_delta
        )
        params, (loss, gradient) = params + step, trial
    return params


def _sample_line_features(most: int, texts: pa.Array, draws: pa.Array) -> pa.Array:
    """Return the flattened features of a random window of up to ``most`` consecutive lines from each text."""
    lines = _extract_line_features(texts)
    sizes = np.minimum(np.diff(lines.offsets), most)
    starts = lines.offsets[:-1] + draws.to_numpy() % (
        np.diff(lines.offsets) - sizes + 1
    )
    values = lines.features[concat_ranges(starts, starts + sizes)].ravel()
    return pa.ListArray.from_arrays(
        sizes_to_offsets(sizes * _NUM_FEATURES).astype(np.int32), values
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_lines: int = 32,
    penalty: float = 1.0,
) -> QualityModel:
    """Fit the CRF to ``labels`` (``doc_id``, and ``quality``: 1 for good, 0 for bad), using only text features.

    Training uses a hash-based sample of at most ``max_documents`` labelled documents and ``max_lines`` lines per
    document. Lines inherit their document's label. Documents are concatenated in pairs so that the training chains
    include label changes. Null and conflicting labels are ignored; with no usable labels, every line gets a
    probability of 0.5.
    """
    rows = to_keyed_rows(docs).filter(col("text").rlike(r"\S"))
    mean_labels = (
        labels.filter("quality in (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("good"))
    )
    valid_labels = mean_labels.filter("good in (0, 1)").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id")).limit(max_documents)
    lines = text_udf(partial(_sample_line_features, max_lines), "array<double>")(
        "text", "variant"
    )
    featurized = rows.join(broadcast(sampled_labels), "doc_id").select(
        "id", "variant", "good", lines.alias("lines")
    )
    sample = (
        featurized.orderBy(xxhash64("id", "variant")).limit(max_documents).toArrow()
    )
    if not len(sample):
        return QualityModel()

    features = sample["lines"].combine_chunks()
    line_counts = features.value_lengths().to_numpy() // _NUM_FEATURES
    offsets = np.append(sizes_to_offsets(line_counts)[:-1:2], line_counts.sum())
    inputs = _add_context_features(
        features.flatten().to_numpy().reshape(-1, _NUM_FEATURES), offsets
    )
    # Floor the scale so that a feature with low variance in the sample cannot dominate predictions on unseen data.
    mean = inputs.mean(0)
    scale = np.maximum(inputs.std(0), 0.1)
    scaled = np.column_stack([(inputs - mean) / scale, np.ones(len(inputs))])
    targets = np.repeat(sample["good"].to_numpy(), line_counts)
    *weights, bias, coupling = _minimize(
        partial(_loss, scaled, targets, offsets), scaled.shape[1] + 1, penalty
    )
    weights = weights / scale
    return QualityModel(
        tuple(weights.tolist()), float(bias - weights @ mean), float(coupling)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 and ``line_scores`` (one per non-blank line) to every row, without a shuffle.

    Null, empty or blank texts have no lines and a score of 0. Other columns are preserved, and duplicate rows get
    identical results.
    """
    scored = to_keyed_rows(docs).withColumn(
        "scored", text_udf(model.scores, "score double, lines array<double>")("text")
    )
    return restore_columns(
        scored, docs, score=col("scored.score"), line_scores=col("scored.lines")
    )
