"""Utilities shared by the two text classifiers: n-gram feature hashing, capped per-label sampling and a linear SVM."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.llm.arrays import (
    SLICE_BYTES,
    mark_run_starts,
    batch_by_weight,
    chunk_text,
)
from playledger.operators.joins import broadcast_if_small
from playledger.operators.ranking import top_n_per_group
from playledger.runtime import materialize

# Maps a batch of texts to one (text indices, n-gram hashes) pair of arrays per n-gram type.
NgramExtractor = Callable[[Sequence[bytes]], Iterable[tuple[np.ndarray, np.ndarray]]]
SparseRow = tuple[np.ndarray, np.ndarray]

_SAMPLE_HASH_RANGE = 1 << 40
# Hard limit on chunk size, because some writing systems have no whitespace to split on.
_MAX_CHUNK_BYTES = 2 * SLICE_BYTES


@dataclass(frozen=True)
class SparseRows:
    """``count`` sparse vectors in coordinate (COO) format: (row, feature, value) entries sorted by row."""

    count: int
    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray

    def unit_length(self, values: np.ndarray) -> Self:
        """Return a copy with the given values, L2-normalised per row. Zero vectors stay zero."""
        norms = np.sqrt(np.bincount(self.row, values * values, self.count))
        return replace(
            self,
            value=(values / np.where(norms, norms, 1)[self.row]).astype(np.float32),
        )

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return each vector's dot product with ``weights``, plus the bias stored in ``weights[-1]``."""
        return (
            np.bincount(self.row, self.value * weights[self.feature], self.count)
            + weights[-1]
        )

    def only(self, row_mask: np.ndarray) -> Self:
        """Return a copy in which the rows not selected by ``row_mask`` are empty."""
        entry_mask = row_mask[self.row]
        return replace(
            self,
            row=self.row[entry_mask],
            feature=self.feature[entry_mask],
            value=self.value[entry_mask],
        )

    def split(self) -> list[SparseRow]:
        """Return a (feature indices, values) pair for each vector."""
        boundaries = np.searchsorted(self.row, np.arange(1, self.count))
        return list(
            zip(
                np.split(self.feature.astype(np.int32), boundaries),
                np.split(self.value, boundaries),
            )
        )


def count_ngrams(
    texts: Sequence[bytes], extract_ngrams: NgramExtractor, bits: int
) -> SparseRows:
    """Count each text's n-grams, hashed to ``bits`` bits. Long texts are processed in chunks, not truncated."""
    keys, counts = np.empty(0, np.int64), np.empty(0)
    indexed_chunks = (
        (text_index, chunk[start : start + _MAX_CHUNK_BYTES])
        for text_index, text in enumerate(texts)
        for chunk in chunk_text(text)
        for start in range(0, len(chunk), _MAX_CHUNK_BYTES)
    )
    for batch in batch_by_weight(
        indexed_chunks, lambda item: len(item[1]), SLICE_BYTES
    ):
        text_indices, chunks = zip(*batch)
        row_prefixes, shift = np.array(text_indices) << bits, np.uint64(64 - bits)
        new_keys = np.concatenate(
            [
                row_prefixes[chunk_indices] | (hashes >> shift).view(np.int64)
                for chunk_indices, hashes in extract_ngrams(chunks)
            ]
        )
        new_keys = np.sort(
            new_keys.astype(np.min_scalar_type(len(texts) << bits))
        ).astype(np.int64)
        run_starts = np.flatnonzero(mark_run_starts(new_keys))
        new_keys, new_counts = new_keys[run_starts], np.diff(
            run_starts, append=len(new_keys)
        )
        if len(keys):
            new_keys, inverse = np.unique(
                np.append(keys, new_keys), return_inverse=True
            )
            new_counts = np.bincount(inverse, np.append(counts, new_counts))
        keys, counts = new_keys, new_counts
    return SparseRows(len(texts), keys >> bits, keys & ((1 << bits) - 1), counts)


def fit_svm(
    rows: Sequence[SparseRow],
    signs: np.ndarray,
    bits: int,
    cost: float = 1.0,
    tolerance: float = 0.1,
    max_passes: int = 100,
) -> np.ndarray:
    """Fit a linear SVM to +1/-1 labels and return its weights, with the bias as the last element.

    Minimises ``|w|^2/2 + cost * hinge loss`` by dual coordinate descent (Hsieh et al., 2008): each step solves exactly
    for one row's dual variable in [0, cost]. Training stops when no projected gradient exceeds ``tolerance``, or after
    ``max_passes``. Rows well beyond the margin are skipped until the active set converges (the shrinking heuristic).
    """
    weights, bias = np.zeros(1 << bits), 0.0
    alphas, labels = [0.0] * len(rows), signs.tolist()
    hessian_diag = [float(values @ values) + 1 for _, values in rows]
    rng = np.random.default_rng(0)
    all_indices = np.arange(len(rows))
    active_set = all_indices
    for _ in range(max_passes):
        max_violation, next_active_set = 0.0, []
        for i in rng.permutation(active_set).tolist():
            (features, values), sign, old_alpha = rows[i], labels[i], alphas[i]
            gradient = sign * (float(weights.take(features) @ values) + bias) - 1
            new_alpha = alphas[i] = min(
                max(old_alpha - gradient / hessian_diag[i], 0.0), cost
            )
            if new_alpha != old_alpha:
                max_violation = max(max_violation, abs(gradient))
                weights[features] += (new_alpha - old_alpha) * sign * values
                bias += (new_alpha - old_alpha) * sign
            if new_alpha > 0 or gradient < tolerance:
                next_active_set.append(i)
        if max_violation <= tolerance and len(active_set) == len(rows):
            break
        active_set = all_indices if max_violation <= tolerance else next_active_set
    return np.append(weights, bias).astype(np.float32)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def sample_per_label(examples: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` distinct, untruncated texts per ``label`` by hash, numbering them in a ``rank`` column."""
    label_counts = materialize(
        examples.groupBy("label").agg(F.count("*").alias("rows"))
    )
    sample_hash = F.pmod(F.xxhash64("text"), F.lit(_SAMPLE_HASH_RANGE))
    # Downsample to about twice the target size first to keep most texts out of the shuffle.
    downsampled = examples.join(broadcast_if_small(label_counts), "label").filter(
        sample_hash / _SAMPLE_HASH_RANGE < 2 * size / F.col("rows")
    )
    deduplicated = downsampled.select(
        "label", "text", sample_hash.alias("draw")
    ).distinct()
    return top_n_per_group(
        deduplicated, ["label"], ["draw", "text"], size, "rank"
    ).drop("draw")
