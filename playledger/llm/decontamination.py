"""Detect benchmark contamination with a prefix-filtered set similarity join (Chaudhuri et al., 2006; Xiao et al., 2008).

Each benchmark window is a set of word shingles with their offsets. Any document span that meets the containment
threshold must contain one of the window's rarest shingles, its *prefix*. Only prefixes are joined to the corpus. Length
and position filters prune the candidates, and the rest are verified word by word.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.llm.arrays import (
    hash_ngrams,
    find_text_indices,
    iter_text_slices,
    hash_tokens,
)
from playledger.llm.frames import (
    content_hash,
    total_span_length,
    doc_id,
    map_texts,
    merge_spans,
    filter_documents_by_keys,
    utf8_bytes,
)
from playledger.operators.joins import broadcast_if_small, lookup_join
from playledger.runtime import materialize

# Lower-cases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALISATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_DOCUMENT_KEYS = ("doc_id", "text_key")
_BLOOM_BITS_PER_SHINGLE = 1024
_MAX_BLOOM_BITS = 1 << 28
_PROBES_PER_BATCH = 1 << 14


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    shingle: int = 3,
    containment: float = 1.0,
    min_percent: int = 5,
) -> DataFrame:
    """Return doc_id, text_key, n_words, spans, n_hit, items and contaminated for each row of ``documents``.

    Text is split into words on ASCII punctuation, whitespace and control characters, with A-Z lower-cased. A window is
    ``window`` consecutive words of a ``benchmark`` item (item_id, text), or the whole item if it is shorter. A document
    span of the same length matches if it has at least the ``containment`` fraction of the window's shingles at the same
    offsets; 1 requires an exact match. ``spans`` holds the matched word ranges [start, end), ``n_hit`` their total
    length and ``items`` the sorted ids of the matched items. A document is contaminated if it has matches and they
    cover at least ``min_percent`` percent of its words.

    Null and empty texts in either input have no words, and long texts are not truncated. Each row is evaluated on its
    own text, even if its id is null or duplicated. Duplicate items count once; items with a null id can match but are
    omitted from ``items``. An empty benchmark yields no matches, and empty ``documents`` yields no rows. Other columns
    are ignored.
    """
    if not (1 <= shingle <= window and 0 < containment <= 1):
        raise ValueError(
            "shingle must be from 1 to window, and containment above 0 and at most 1"
        )
    windows = map_texts(partial(_extract_item_windows, size=window), "array<binary>")
    item_windows = materialize(
        benchmark.select("item_id", F.explode(windows).alias("window")).distinct()
    )
    window_shingles = materialize(
        item_windows.select("window")
        .distinct()
        .mapInArrow(
            partial(_extract_window_shingles, shingle=shingle),
            "window binary, size int, width int, offset int, shingle long",
        )
    )
    max_window_sizes = dict(
        window_shingles.groupBy("width").agg(F.max("size")).collect()
    )
    texts = documents.select(
        doc_id().alias("doc_id"),
        content_hash("text").alias("text_key"),
        utf8_bytes().alias("text"),
    )

    prefixes = materialize(
        _select_prefix_shingles(
            window_shingles, texts, list(max_window_sizes), containment
        )
    )
    probes = materialize(
        texts.mapInArrow(
            partial(
                _generate_probes,
                sieve=_broadcast_bloom_filter(prefixes),
                reaches=max_window_sizes,
            ),
            "doc_id long, text_key long, n_words long, shingle long, position long, lead long, context binary",
        )
    )
    matches = materialize(_verify_candidates(probes, prefixes))

    spans = merge_spans(matches.drop("window"), *_DOCUMENT_KEYS)
    item_matches = matches.select(*_DOCUMENT_KEYS, "window").join(
        broadcast_if_small(item_windows), "window"
    )
    items_per_document = item_matches.groupBy(*_DOCUMENT_KEYS).agg(
        F.sort_array(F.collect_set("item_id")).alias("items")
    )
    word_counts = probes.filter(F.col("shingle").isNull()).select(
        *_DOCUMENT_KEYS, "n_words"
    )
    n_hit = F.col("n_hit")
    return (
        lookup_join(
            word_counts,
            lookup_join(spans, items_per_document, _DOCUMENT_KEYS),
            _DOCUMENT_KEYS,
        )
        .withColumns({name: F.coalesce(name, F.array()) for name in ("spans", "items")})
        .withColumn("n_hit", total_span_length("spans"))
        .withColumn(
            "contaminated",
            (n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words")),
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **kwargs
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all columns."""
    contaminated_keys = (
        find_contamination(documents, benchmark, **kwargs)
        .filter("contaminated")
        .select(*_DOCUMENT_KEYS)
    )
    return filter_documents_by_keys(
        documents, materialize(contaminated_keys.distinct()), "anti"
    )


def _select_prefix_shingles(
    window_shingles: DataFrame,
    texts: DataFrame,
    widths: Sequence[int],
    containment: float,
) -> DataFrame:
    """Select each window's rarest shingles by corpus frequency, taking one more than a match is allowed to miss."""
    count_shingles = partial(
        _count_shingles, sieve=_broadcast_bloom_filter(window_shingles), widths=widths
    )
    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "shingle long, uses long"
    )
    frequencies = partial_counts.groupBy("shingle").agg(F.sum("uses").alias("uses"))
    by_frequency = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("uses"), "shingle", "offset"
    )
    n_shingles = F.col("size") - F.col("width") + 1
    return (
        lookup_join(window_shingles, frequencies, ["shingle"])
        .withColumns(
            {
                "needed": F.ceil(F.round(n_shingles * containment, 9)),
                "rank": F.row_number().over(by_frequency),
            }
        )
        .filter(F.col("rank") <= n_shingles - F.col("needed") + 1)
        .drop("uses", "rank")
    )


def _verify_candidates(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join probes to prefix shingles and return the verified matches as (document keys, window, start, end)."""
    size = F.col("size")
    width = F.col("width")
    start = F.col("position") - F.col("offset")
    window_words = F.split(F.decode("window", "ISO-8859-1"), " ")
    context_words = F.split(F.decode("context", "ISO-8859-1"), " ")
    candidate_words = F.slice(
        context_words, (F.col("lead") - F.col("offset") + 1).cast("int"), size
    )
    matching_shingles = F.filter(
        F.sequence(F.lit(1), size - width + 1),
        lambda pos: F.array_min(F.slice("agrees", pos, width)),
    )
    long_enough = F.col("n_words") >= size
    in_bounds = (start >= 0) & (start + size <= F.col("n_words"))
    return (
        probes.join(broadcast_if_small(prefixes), "shingle")
        .filter(long_enough & in_bounds)
        # Wrapping the comparison in explode stops the optimizer from re-evaluating it for every shingle.
        .withColumn(
            "agrees",
            F.explode(
                F.array(
                    F.zip_with(
                        candidate_words, window_words, lambda left, right: left == right
                    )
                )
            ),
        )
        .filter(F.size(matching_shingles) >= F.col("needed"))
        .select(
            *_DOCUMENT_KEYS, "window", start.alias("start"), (start + size).alias("end")
        )
    )


def _broadcast_bloom_filter(shingles: DataFrame) -> Broadcast:
    """Broadcast a single-hash Bloom filter of the shingles (at most 32 MB). Later joins discard false positives."""
    n_bits = min(
        _MAX_BLOOM_BITS, _BLOOM_BITS_PER_SHINGLE << shingles.count().bit_length()
    )
    bit_index = F.col("shingle").bitwiseAND(n_bits - 1)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    bitmap_words = (
        shingles.groupBy(F.shiftright(bit_index, 6).alias("word"))
        .agg(F.bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(n_bits // 64, "<i8")
    bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
    return shingles.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))


class _TokenizedTexts:
    """A batch of tokenized texts, with words indexed consecutively across the batch."""

    def __init__(self, texts: Sequence[bytes]):
        self.data = b" ".join(texts).translate(_NORMALISATION_TABLE)
        boundaries = np.flatnonzero(
            np.diff(
                np.frombuffer(self.data, np.uint8) != 0x20, prepend=False, append=False
            )
        )
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.hashes = hash_tokens(self.data, self.starts, self.ends)
        self.owner = find_text_indices(texts, self.starts)
        self.counts = np.bincount(self.owner, minlength=len(texts))
        self.first = np.cumsum(self.counts) - self.counts

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        starts, hashes = hash_ngrams(self.hashes, self.owner, width)
        return starts, hashes.view(np.int64)

    def sifted(self, width: int, sieve: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, hashes = self.shingles(width)
        bit_indices = hashes & (8 * len(sieve) - 1)
        hit_indices = np.flatnonzero(
            (sieve[bit_indices >> 3] >> (bit_indices & 7).astype(np.uint8)) & 1
        )
        return starts[hit_indices], hashes[hit_indices]

    def passage(self, start: int, stop: int) -> bytes:
        return b" ".join(self.data[self.starts[start] : self.ends[stop - 1]].split())


def _extract_item_windows(texts: pa.Array, size: int) -> pa.Array:
    def build_windows(words: list[bytes]) -> list[bytes]:
        return [
            b" ".join(words[start : start + size])
            for start in range(max(len(words) - size + 1, bool(words)))
        ]

    return pa.array(
        [
            build_windows(text.translate(_NORMALISATION_TABLE).split())
            for text in texts.to_pylist()
        ],
        pa.list_(texts.type),
    )


def _extract_window_shingles(
    batches: Iterable[pa.RecordBatch], shingle: int
) -> Iterator[pa.RecordBatch]:
    """Yield the shingles of each window. A window with fewer than ``shingle`` words becomes a single shingle."""
    for batch in batches:
        for row_offset, texts in iter_text_slices(batch["window"]):
            tokens = _TokenizedTexts(texts)
            for width in range(1, shingle + 1):
                starts, hashes = tokens.shingles(width)
                matches_width = (
                    np.minimum(tokens.counts, shingle)[tokens.owner[starts]] == width
                )
                starts, text_indices = (
                    starts[matches_width],
                    tokens.owner[starts[matches_width]],
                )
                yield pa.record_batch(
                    {
                        "window": batch["window"].take(row_offset + text_indices),
                        "size": tokens.counts[text_indices].astype(np.int32),
                        "width": np.full(len(starts), width, np.int32),
                        "offset": (starts - tokens.first[text_indices]).astype(
                            np.int32
                        ),
                        "shingle": hashes[matches_width],
                    }
                )


def _count_shingles(
    batches: Iterable[pa.RecordBatch], sieve: Broadcast, widths: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slices = (
            _TokenizedTexts(texts) for _, texts in iter_text_slices(batch["text"])
        )
        if candidate_hashes := [
            tokens.sifted(width, sieve.value)[1]
            for tokens in slices
            for width in widths
        ]:
            shingles, counts = np.unique(
                np.concatenate(candidate_hashes), return_counts=True
            )
            yield pa.record_batch({"shingle": shingles, "uses": counts})


def _generate_probes(
    batches: Iterable[pa.RecordBatch], sieve: Broadcast, reaches: Mapping[int, int]
) -> Iterator[pa.RecordBatch]:
    """Yield a probe row, with its surrounding words, for each shingle that passes the Bloom filter ``sieve``.

    Each document also gets one row with a null shingle, which carries its word count. ``reaches`` maps each shingle
    width to its maximum window size, which bounds the context a probe needs.
    """
    column_names = [
        *_DOCUMENT_KEYS,
        "n_words",
        "shingle",
        "position",
        "lead",
        "context",
    ]
    for batch in batches:
        keys, binary_type = batch.select(_DOCUMENT_KEYS), batch["text"].type
        for row_offset, texts in iter_text_slices(batch["text"]):
            tokens = _TokenizedTexts(texts)
            null_columns = [
                pa.nulls(len(texts), dtype)
                for dtype in (pa.int64(), pa.int64(), pa.int64(), binary_type)
            ]
            yield pa.record_batch(
                [
                    *keys.slice(row_offset, len(texts)).columns,
                    tokens.counts,
                    *null_columns,
                ],
                column_names,
            )
            for width, max_window_size in reaches.items():
                candidate_starts, hashes = tokens.sifted(width, sieve.value)
                for i in range(0, len(candidate_starts), _PROBES_PER_BATCH):
                    starts = candidate_starts[i : i + _PROBES_PER_BATCH]
                    shingles = hashes[i : i + _PROBES_PER_BATCH]
                    text_indices = tokens.owner[starts]
                    position = starts - tokens.first[text_indices]
                    n_words = tokens.counts[text_indices]
                    lookbehind = np.minimum(position, max_window_size - width)
                    lookahead = np.minimum(n_words - position, max_window_size)
                    context = pa.array(
                        map(tokens.passage, starts - lookbehind, starts + lookahead),
                        binary_type,
                    )
                    columns = [
                        *keys.take(row_offset + text_indices).columns,
                        n_words,
                        shingles,
                        position,
                        lookbehind,
                        context,
                    ]
                    yield pa.record_batch(columns, column_names)
