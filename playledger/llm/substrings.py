"""Remove substrings that already occur in an earlier document, using a depth-limited radix sort of all suffixes.

A *window* is the first ``threshold`` bytes of a suffix. Suffixes are sorted by most-significant-digit passes that stop
at that depth, so the groups still tied at the end are exactly the duplicate windows. Hashes are only used for
partitioning; equality is always checked on the actual bytes.

Shuffling each suffix with its window would move ``threshold`` times the corpus size. The leading digit is therefore
taken from the window's minimizer, the minimum hash of its n-grams (Roberts et al., 2004). Equal windows share a
minimizer, as do most adjacent windows, which are shuffled together as one *run* of overlapping windows.

A large corpus needs several shuffles to reach buckets small enough for a task to sort, and each writes a copy of its
runs to disk. Buckets are therefore processed in as many *waves* as there are shuffles, which limits peak disk usage to
one copy of all runs.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.llm.arrays import (
    SLICE_BYTES,
    mark_run_starts,
    batch_by_weight,
    keep_leading_bytes,
    sliding_uint64,
    concat_ranges,
    mix64,
)
from playledger.llm.frames import content_hash, doc_id, match, merge_spans, utf8_bytes
from playledger.runtime import materialize, temporary_settings

# Runs are shuffled in compressed blocks. A block with null text lists spans that are already known to be duplicates.
_BLOCKS = "bucket long, places binary, text binary"
_BLOCK_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "places": pa.binary(), "text": pa.binary()}
)
_PLACE_COLUMNS = ("doc_id", "start", "size", "key")
_DEAL_BYTES = 16 << 20
_BUCKETS_PER_TASK = 16
_MAX_SORT_TASKS = 200_000
_MAX_RUN_WINDOWS = 256
_ORIGIN_STEP = 1 << 31
# Let Spark delete a wave's shuffle files once its spans are materialized, instead of waiting for garbage collection.
_RELEASE_SHUFFLE = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

# Sample one in this many documents to detect skewed minimizers. This only affects load balancing.
_CENSUS_STRIDE = 64
_MAX_CROWDED = 1 << 20


def remove_repeats(
    documents: DataFrame,
    threshold: int = 50,
    bucket_windows: int = 1 << 20,
    fan_out: int = 2048,
) -> DataFrame:
    """Add ``spans``, the maximal duplicate byte ranges [start, end), and ``kept``, the bytes left after removing them.

    A byte is removed if it lies within ``threshold`` consecutive UTF-8 bytes that also occur in a document with a
    smaller ``doc_id``. Spans may split a multibyte character, so ``kept`` is binary. A task sorts about
    ``bucket_windows`` suffixes at a time, and each shuffle splits a bucket at most ``fan_out`` ways; neither setting
    affects the result.

    Null texts are treated as empty, and long texts are not truncated. Rows with a null id are excluded from matching.
    Rows that share an id are not deduplicated against each other, even if identical. Empty input gives an empty result.
    Existing columns are preserved unless they share a name with an added column.
    """
    if threshold < 1 or bucket_windows < 1 or fan_out < 2:
        raise ValueError(
            "threshold and bucket_windows must be positive, and fan_out at least 2"
        )
    total_bytes, origin = _compute_size_and_offsets(documents)
    texts = documents.select(
        doc_id().alias("doc_id"), origin.alias("origin"), utf8_bytes().alias("text")
    ).dropna()
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(4 * parallelism, math.ceil(total_bytes / bucket_windows))
    sorter = _SuffixSorter(
        threshold, num_buckets, range(num_buckets), np.empty(0, np.int64)
    )
    sorter = replace(
        sorter, crowded=_find_skewed_minimizers(texts, sorter, bucket_windows)
    )

    num_waves = len(_compute_shuffle_strides(num_buckets, fan_out))
    spans = None
    for bounds in pairwise(num_buckets * i // num_waves for i in range(num_waves + 1)):
        duplicates = _find_wave_repeats(
            texts, replace(sorter, wave=range(*bounds)), fan_out
        )
        if spans is not None:
            duplicates = duplicates.unionByName(
                spans.select("doc_id", "origin", F.inline("spans"))
            )
        with temporary_settings(documents.sparkSession, _RELEASE_SHUFFLE):
            spans = materialize(merge_spans(duplicates, "doc_id", "origin"))

    annotated_df = match(documents, spans, "left", doc_id=doc_id(), origin=origin)
    annotated_df = annotated_df.withColumn("spans", F.coalesce("spans", F.array()))
    return annotated_df.withColumn(
        "kept", F.arrow_udf(_remove_spans, "binary")(utf8_bytes(), "spans")
    )


def find_tied_suffixes(
    data: bytes, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and group ids of suffixes that share their first ``depth`` bytes with another, in sort order.

    Each pass sorts the groups by their next radix digit: as many bytes as fit in 64 bits alongside the group id. A
    suffix in a singleton group is unique and is dropped from later passes.
    """
    digits = sliding_uint64(data)
    group_ids = np.zeros(len(starts), np.uint64)
    offset = 0
    while offset < depth and len(starts):
        width = min(depth - offset, (64 - int(group_ids[-1]).bit_length()) // 8)
        keys = digits[offset:][starts].byteswap(inplace=True)
        keys >>= np.uint64(64 - 8 * width)
        keys |= group_ids << np.uint64(8 * width % 64)
        order = keys.argsort()
        is_group_start = mark_run_starts(keys[order])
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        starts = starts[order[tied]]
        group_ids = np.cumsum(is_group_start[tied], dtype=np.uint64) - np.uint64(1)
        offset += width
    return starts, group_ids.astype(np.int64)


@dataclass(frozen=True)
class _SuffixSorter:
    """Executor-side logic for the buckets of one ``wave``. Run tables have doc_id, start, size, key and text columns."""

    threshold: int
    buckets: int
    wave: range
    crowded: np.ndarray

    def count_windows(
        self, texts: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for tables in batch_by_weight(self._runs(texts), _table_bytes, _DEAL_BYTES):
            unique_runs = (
                pa.concat_tables(tables)
                .group_by(["key", "size", "text"], use_threads=False)
                .aggregate([])
            )
            window_counts = pc.subtract(unique_runs["size"], self.threshold - 1)
            yield from pa.table(
                {"key": unique_runs["key"], "windows": window_counts}
            ).to_batches()

    def deal_texts(
        self, texts: Iterable[pa.RecordBatch], stride: int
    ) -> Iterator[pa.RecordBatch]:
        return self._deal(self._runs(texts), stride)

    def deal_again(
        self, blocks: Iterable[pa.RecordBatch], stride: int
    ) -> Iterator[pa.RecordBatch]:
        for batch in blocks:
            is_duplicate = pc.is_null(batch["text"])
            yield batch.filter(is_duplicate)
            yield from self._deal(
                map(_unpack_block, _rows([batch.filter(pc.invert(is_duplicate))])),
                stride,
            )

    def sort_buckets(
        self, blocks: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for _, bucket_blocks in groupby(_rows(blocks), itemgetter("bucket")):
            pending = []
            for runs in map(_unpack_block, bucket_blocks):
                if "text" in runs.column_names:
                    pending.append(runs)
                else:
                    yield _spans(
                        *(runs[name].to_numpy() for name in ("doc_id", "start", "size"))
                    )
            if pending:
                pa.default_memory_pool().release_unused()
                yield self._repeats(pa.concat_tables(pending))

    def _runs(self, texts: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        chunks = (
            (
                row["doc_id"],
                row["origin"] + start,
                row["text"][start : start + SLICE_BYTES + self.threshold - 1],
            )
            for row in _rows(texts)
            for start in range(0, len(row["text"]) - self.threshold + 1, SLICE_BYTES)
        )
        for batch in batch_by_weight(chunks, lambda chunk: len(chunk[2]), SLICE_BYTES):
            ids, offsets, contents = zip(*batch)
            if len(runs := self._cut(np.array(ids), np.array(offsets), contents)):
                yield runs

    def _cut(
        self, ids: np.ndarray, offsets: np.ndarray, texts: tuple[bytes, ...]
    ) -> pa.Table:
        """Split texts into runs of adjacent windows with the same key, keeping only the runs in this wave."""
        data = b"".join(texts)
        sizes = np.array([len(text) for text in texts])
        text_starts = np.cumsum(sizes) - sizes
        window_stops = text_starts + sizes - self.threshold + 1
        keys = self._window_keys(data)
        is_boundary = np.append(mark_run_starts(keys), True)
        is_boundary[text_starts] = is_boundary[window_stops] = True
        bounds = np.flatnonzero(is_boundary)
        for long_run in np.flatnonzero(np.diff(bounds) > _MAX_RUN_WINDOWS):
            is_boundary[bounds[long_run] : bounds[long_run + 1] : _MAX_RUN_WINDOWS] = (
                True
            )
        bounds = np.flatnonzero(is_boundary)
        text_idx = np.searchsorted(text_starts, bounds[:-1], "right") - 1
        bucket = keys[bounds[:-1]] % self.buckets
        is_valid = (
            (bounds[:-1] < window_stops[text_idx])
            & (bucket >= self.wave.start)
            & (bucket < self.wave.stop)
        )
        start = bounds[:-1][is_valid]
        size = np.diff(bounds)[is_valid] + self.threshold - 1
        text_idx = text_idx[is_valid]
        content = (
            pa.LargeListViewArray.from_arrays(
                start, size, np.frombuffer(data, np.uint8)
            )
            .flatten()
            .to_numpy()
        )
        metadata = (
            ids[text_idx],
            offsets[text_idx] + start - text_starts[text_idx],
            size,
            keys[start],
        )
        return pa.table(
            [*metadata, _to_binary_array(content, size)], [*_PLACE_COLUMNS, "text"]
        )

    def _window_keys(self, data: bytes) -> np.ndarray:
        """Return each window's partition key: its minimizer, or the full window's hash if the minimizer is skewed."""
        values = sliding_uint64(data)
        ngram_size = max(1, min(self.threshold // 4, 16))
        keys = _hash_at(values, slice(len(data) - ngram_size + 1), ngram_size)
        ngrams_covered = 1
        ngrams_per_window = self.threshold - ngram_size + 1
        while ngrams_covered < ngrams_per_window:
            step = min(ngrams_covered, ngrams_per_window - ngrams_covered)
            keys = np.minimum(keys[:-step], keys[step:])
            ngrams_covered += step
        if len(self.crowded):
            starts = np.flatnonzero(mark_run_starts(keys))
            is_skewed = (
                self.crowded.take(
                    np.searchsorted(self.crowded, keys[starts]), mode="clip"
                )
                == keys[starts]
            )
            skewed_windows = concat_ranges(
                starts[is_skewed], np.diff(starts, append=len(keys))[is_skewed]
            )
            keys[skewed_windows] = _hash_at(values, skewed_windows, self.threshold)
        return keys

    def _deal(
        self, tables: Iterable[pa.Table], stride: int
    ) -> Iterator[pa.RecordBatch]:
        for blocks in map(
            partial(self._pack, stride=stride),
            batch_by_weight(tables, _table_bytes, _DEAL_BYTES),
        ):
            pa.default_memory_pool().release_unused()
            yield blocks

    def _pack(self, tables: list[pa.Table], stride: int) -> pa.RecordBatch:
        """Pack runs into one block per ``stride`` buckets, omitting the text of duplicates from later documents."""
        metadata = np.concatenate(
            [[runs[name].to_numpy() for name in _PLACE_COLUMNS] for runs in tables],
            axis=1,
        )
        unique_texts, text_idx, min_doc_ids = _deduplicate_runs(
            pa.concat_tables(tables)
        )
        tables.clear()
        ids, _, _, keys = metadata
        keys %= self.buckets
        digit = keys // stride
        is_duplicate = ids > min_doc_ids[text_idx]
        compress = zstandard.ZstdCompressor(level=3).compress
        blocks = []
        if is_duplicate.any():
            arbitrary_bucket = digit[len(digit) // 2]
            blocks.append(
                {
                    "bucket": arbitrary_bucket,
                    "places": compress(_encode_byte_planes(metadata[:, is_duplicate])),
                }
            )
        order = np.flatnonzero(~is_duplicate)
        order = order[np.argsort(digit[order], kind="stable")]
        for run_idx in np.split(
            order, np.flatnonzero(mark_run_starts(digit[order]))[1:]
        ):
            planes = _encode_byte_planes(metadata[:, run_idx])
            text = _get_value_bytes(unique_texts.take(text_idx[run_idx]))
            blocks.append(
                {
                    "bucket": digit[run_idx[0]],
                    "places": compress(planes),
                    "text": compress(text),
                }
            )
        return pa.RecordBatch.from_pylist(blocks, _BLOCK_SCHEMA)

    def _repeats(self, runs: pa.Table) -> pa.RecordBatch:
        """Return the spans of the windows in one bucket that also occur in an earlier document."""
        unique_texts, text_idx, min_doc_ids = _deduplicate_runs(runs)
        sizes = pc.binary_length(unique_texts).to_numpy()
        run_starts = np.cumsum(sizes) - sizes
        starts, group_ids = find_tied_suffixes(
            _get_value_bytes(unique_texts),
            concat_ranges(run_starts, sizes - self.threshold + 1),
            self.threshold,
        )
        byte_to_run = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        window_doc_ids = min_doc_ids[byte_to_run[starts]]
        starts = np.sort(
            starts[
                window_doc_ids > _min_per_group(window_doc_ids, group_ids)[group_ids]
            ]
        )

        bounds = np.flatnonzero(
            mark_run_starts(starts - np.arange(len(starts)))
            | mark_run_starts(byte_to_run[starts])
        )
        span_runs = byte_to_run[starts[bounds]]
        span_sizes = np.diff(bounds, append=len(starts)) + self.threshold - 1
        span_offsets = starts[bounds] - run_starts[span_runs]
        span_counts = np.bincount(span_runs, minlength=len(sizes))

        # Copies of a run in later documents are removed entirely; in its earliest document, only the matched spans are.
        ids, start, size = (
            runs[name].to_numpy() for name in ("doc_id", "start", "size")
        )
        is_duplicate = ids > min_doc_ids[text_idx]
        counts = np.where(is_duplicate, 0, span_counts[text_idx])
        run_idx = np.repeat(np.arange(len(ids)), counts)
        span_idx = concat_ranges(
            (np.cumsum(span_counts) - span_counts)[text_idx], counts
        )
        return _spans(
            np.append(ids[is_duplicate], ids[run_idx]),
            np.append(start[is_duplicate], start[run_idx] + span_offsets[span_idx]),
            np.append(size[is_duplicate], span_sizes[span_idx]),
        )


def _compute_shuffle_strides(num_buckets: int, fan_out: int) -> list[int]:
    """Return the number of buckets still grouped together after each shuffle, decreasing to one."""
    strides = [1]
    while strides[0] * fan_out < num_buckets:
        strides.insert(0, strides[0] * fan_out)
    return strides


def _partition_wave(texts: DataFrame, sorter: _SuffixSorter, fan_out: int) -> DataFrame:
    """Partition the runs of the sorter's wave into single-bucket blocks.

    Whether a run is marked as a duplicate early, and which bucket its span is sent to, depends on the other runs in its
    batch. Every pass therefore reads in a deterministic order: a task retried after executor loss must not send a span
    to a bucket that has already been processed.
    """
    first_stride, *remaining_strides = _compute_shuffle_strides(
        len(sorter.wave), fan_out
    )
    sorted_texts = texts.sortWithinPartitions("doc_id", "origin")
    blocks = sorted_texts.mapInArrow(
        partial(sorter.deal_texts, stride=first_stride), _BLOCKS
    )
    for stride in remaining_strides:
        rebalanced_df = blocks.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", "places"
        )
        blocks = rebalanced_df.mapInArrow(
            partial(sorter.deal_again, stride=stride), _BLOCKS
        )
    return blocks


def _find_wave_repeats(
    texts: DataFrame, sorter: _SuffixSorter, fan_out: int
) -> DataFrame:
    """Return the duplicate spans (doc_id, origin, start, end) among the windows in the sorter's wave."""
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        parallelism, min(len(sorter.wave) // _BUCKETS_PER_TASK, _MAX_SORT_TASKS)
    )
    blocks = (
        _partition_wave(texts, sorter, fan_out)
        .repartition(num_tasks, "bucket")
        .sortWithinPartitions("bucket")
    )
    duplicates = blocks.mapInArrow(
        sorter.sort_buckets, "doc_id long, start long, end long"
    )
    origin = F.col("start") - F.col("start") % _ORIGIN_STEP
    return duplicates.withColumns(
        {
            "origin": origin,
            "start": F.col("start") - origin,
            "end": F.col("end") - origin,
        }
    )


def _compute_size_and_offsets(documents: DataFrame) -> tuple[int, Column]:
    """Return the corpus size in bytes and each text's base offset, which is 0 unless different texts share an id."""
    text_hash = content_hash("text")
    id_stats = documents.groupBy(doc_id().alias("doc_id")).agg(
        F.sum(F.length(utf8_bytes())).alias("bytes"),
        (F.min(text_hash) != F.max(text_hash)).alias("is_shared"),
    )
    total_bytes, has_shared_ids = (
        id_stats.dropna().agg(F.sum("bytes"), F.bool_or("is_shared")).first()
    )
    return total_bytes or 0, (
        F.pmod(text_hash, F.lit(_ORIGIN_STEP)) * _ORIGIN_STEP
        if has_shared_ids
        else F.lit(0)
    )


def _find_skewed_minimizers(
    texts: DataFrame, sorter: _SuffixSorter, bucket_windows: int
) -> np.ndarray:
    """Return the minimizers whose distinct windows are estimated to exceed half a bucket, in ascending order.

    Windows with these minimizers are partitioned by their own hash instead.
    """
    sample_df = texts.filter(F.xxhash64("doc_id") % _CENSUS_STRIDE == 0)
    counts = sample_df.mapInArrow(sorter.count_windows, "key long, windows long")
    estimated_counts = counts.groupBy("key").agg(
        (F.sum("windows") * _CENSUS_STRIDE).alias("load")
    )
    skewed_keys = (
        estimated_counts.filter(F.col("load") > bucket_windows / 2)
        .orderBy(F.desc("load"))
        .limit(_MAX_CROWDED)
    )
    return np.sort(skewed_keys.toArrow()["key"].to_numpy())


def _hash_at(
    values: np.ndarray, positions: slice | np.ndarray, length: int
) -> np.ndarray:
    hashes = np.uint64(length)
    for offset in range(0, length, 8):
        hashes = mix64(
            hashes ^ keep_leading_bytes(values[offset:][positions], length - offset)
        )
    return hashes.view(np.int64)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), 64):
            yield from batch.slice(offset, 64).to_pylist()


def _table_bytes(table: pa.Table) -> int:
    return table.get_total_buffer_size()


def _min_per_group(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    min_values = np.full(group_ids.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_values, group_ids, values)
    return min_values


def _deduplicate_runs(runs: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct texts, each run's index into them, and the minimum ``doc_id`` for each text."""
    encoded = runs["text"].dictionary_encode()
    text_idx = np.concatenate([chunk.indices.to_numpy() for chunk in encoded.chunks])
    return (
        encoded.chunk(0).dictionary,
        text_idx,
        _min_per_group(runs["doc_id"].to_numpy(), text_idx),
    )


def _to_binary_array(content: bytes | np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(sizes))
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(sizes),
        [None, pa.py_buffer(offsets), pa.py_buffer(content)],
    )


def _get_value_bytes(texts: pa.Array) -> bytes:
    return texts.buffers()[2][: texts.total_values_length].to_pybytes()


def _encode_byte_planes(places: np.ndarray) -> bytes:
    """Serialize run metadata as byte planes with delta-encoded ids, grouping the zero bytes for better compression."""
    encoded = np.array(places, order="C")
    encoded[0, 1:] -= places[0, :-1]
    return (
        encoded.view(np.uint8).reshape(len(places), -1, 8).transpose(0, 2, 1).tobytes()
    )


def _unpack_block(block: dict) -> pa.Table:
    planes = np.frombuffer(zstandard.decompress(block["places"]), np.uint8).reshape(
        len(_PLACE_COLUMNS), 8, -1
    )
    id_deltas, start, size, key = (
        planes.transpose(0, 2, 1).copy().view(np.int64)[..., 0]
    )
    runs = pa.table([np.cumsum(id_deltas), start, size, key], _PLACE_COLUMNS)
    if block["text"] is None:
        return runs
    return runs.append_column(
        "text", _to_binary_array(zstandard.decompress(block["text"]), size)
    )


def _spans(ids: np.ndarray, start: np.ndarray, size: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"doc_id": ids, "start": start, "end": start + size})


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def strip_spans(text: bytes, text_spans: list[dict]) -> bytes:
        bounds = [
            0,
            *(bound for span in text_spans for bound in (span["start"], span["end"])),
            len(text),
        ]
        return b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )

    return pa.array(
        (
            strip_spans(text.as_py(), text_spans.as_py())
            for text, text_spans in zip(texts, spans)
        ),
        texts.type,
    )
