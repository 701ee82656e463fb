"""Array helpers for processing batches of text on executors."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# Target bytes of text per slice, small enough for the derived arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 18

# Fibonacci hashing multiplier: the odd integer nearest to 2^64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_UINT64_MASK = np.uint64(2**64 - 1)
_WHITESPACE_PATTERN = re.compile(rb"\s")


def batch_by_weight[T](
    items: Iterable[T], weight_func: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Group consecutive items into batches, yielding each as soon as its total weight reaches ``limit``."""
    batch, batch_weight = [], 0
    for item in items:
        batch.append(item)
        batch_weight += weight_func(item)
        if batch_weight >= limit:
            yield batch
            batch, batch_weight = [], 0
    if batch:
        yield batch


def iter_text_slices(
    texts: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[int, list[bytes]]]:
    """Split a binary column without nulls into small batches of whole texts, yielding ``(row_offset, batch)``."""
    row_offset = 0
    for batch in batch_by_weight((text.as_py() for text in texts), len, SLICE_BYTES):
        yield row_offset, batch
        row_offset += len(batch)


def chunk_text(text: bytes) -> Iterator[bytes]:
    """Split text at whitespace into chunks of about ``SLICE_BYTES``, preserving every byte."""
    start = 0
    while match := _WHITESPACE_PATTERN.search(text, start + SLICE_BYTES):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def find_text_indices(texts: Sequence[bytes], offsets: np.ndarray) -> np.ndarray:
    """Map ascending byte offsets to text indices, assuming the texts are joined by single-byte separators."""
    ends = np.cumsum([len(text) + 1 for text in texts])
    return np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(offsets, ends), prepend=0)
    )


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])``."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a deterministic, bijective bit mixer to uint64 values."""
    mixed = values * _GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    mixed *= _GOLDEN_RATIO_64
    return mixed


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 at every byte offset of ``data``, zero-padded past the end."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def keep_leading_bytes(values: np.ndarray, num_bytes: int | np.ndarray) -> np.ndarray:
    """Mask ``sliding_uint64`` values to their first ``num_bytes`` bytes. ``num_bytes`` must be at least 1."""
    return values & (
        _UINT64_MASK >> (64 - 8 * np.minimum(num_bytes, 8)).astype(np.uint64)
    )


def hash_tokens(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each token from its length and its first and last eight bytes. Equal tokens have equal hashes."""
    windows = sliding_uint64(data)
    lengths = ends - starts
    head = keep_leading_bytes(windows[starts], lengths)
    tail = keep_leading_bytes(windows[np.maximum(starts, ends - 8)], lengths)
    return mix64(mix64(head) + lengths.astype(np.uint64) * _GOLDEN_RATIO_64 + tail)


def hash_ngrams(
    token_hashes: np.ndarray, text_indices: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of every token n-gram that lies within a single text."""
    num_ngrams = max(len(token_hashes) - n + 1, 0)
    hashes = np.full(num_ngrams, n, np.uint64)
    for offset in range(n):
        hashes *= _GOLDEN_RATIO_64
        hashes += token_hashes[offset : offset + num_ngrams]
    starts = np.flatnonzero(
        text_indices[:num_ngrams] == text_indices[n - 1 : n - 1 + num_ngrams]
    )
    return starts, mix64(hashes[starts])
