"""Mix sources according to target weights, in fixed-size token blocks.

Each source's documents are concatenated in pseudorandom order and split into blocks. For every output shard, the number
of slots per source is sampled from a multinomial distribution. A keyed permutation maps a source's n-th slot to a
block, so blocks are sampled without replacement within an epoch. Only counts and indexes are shuffled until the tokens
are requested.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playledger.llm.arrays import concat_ranges, mix64
from playledger.llm.frames import (
    content_hash,
    total_span_length,
    doc_id,
    free_name,
    match,
    merge_spans,
)
from playledger.operators.joins import broadcast_if_small, lookup_join
from playledger.runtime import materialize
from playledger.sources.tables import literal_table

# A token is a run of characters other than ASCII whitespace.
_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
_TOKEN_WITH_WHITESPACE_PATTERN = _TOKEN_PATTERN + r"[\x20\x09-\x0D]*"
_DOCUMENT_KEYS = ("doc_id", "text_key")
_DOCUMENTS_PER_BUCKET = 100_000
_MIN_BUCKETS = 256
_SHARDS_PER_SECTION = 16

Weights = Mapping[str | None, float]


@dataclass(frozen=True)
class Mixture:
    """The result of ``mix``.

    ``sizes`` has one row per document: doc_id, text_key, source, size, source_size and target. ``spans`` has one row
    per document span in a sampled block: shard, slot, source, epoch, position in the block, doc_id, text_key, and the
    token range [start, end) within the document.
    """

    documents: DataFrame
    sizes: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return ``sizes`` with the number of tokens ``taken`` from each document, including repeats."""
        sampled_counts = self.spans.groupBy(*_DOCUMENT_KEYS).agg(
            F.sum(F.col("end") - F.col("start")).alias("taken")
        )
        return lookup_join(self.sizes, sampled_counts, _DOCUMENT_KEYS).fillna(
            {"taken": 0}
        )

    def blocks(self) -> DataFrame:
        """Return the training sequences: shard, slot, source, and each block's ``doc_ids`` and ``tokens``."""
        tokens = F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0)
        doc_spans = self.spans.groupBy(*_DOCUMENT_KEYS).agg(
            F.collect_list(
                F.struct("shard", "slot", "source", "position", "start", "end")
            ).alias("parts")
        )
        texts = self.documents.select(
            *(key.alias(name) for name, key in _keys().items()),
            F.col("text").cast("string"),
        )
        tokenized = lookup_join(
            texts.dropDuplicates(_DOCUMENT_KEYS), doc_spans, _DOCUMENT_KEYS, "inner"
        ).withColumn("tokens", tokens)
        segment = F.struct(
            "position",
            "doc_id",
            _slice_tokens("tokens", F.col("start"), F.col("end")).alias("tokens"),
        )
        return (
            tokenized.select("doc_id", "tokens", F.inline("parts"))
            .groupBy("shard", "slot", "source")
            .agg(F.sort_array(F.collect_list(segment)).alias("parts"))
            .withColumns(
                {"doc_ids": F.col("parts.doc_id"), "tokens": F.flatten("parts.tokens")}
            )
            .drop("parts")
        )

    def rows(self) -> DataFrame:
        """Return the mixture with the input's columns: one row per document and epoch in which it was sampled.

        A partially sampled text is reduced to the sampled tokens, each with its trailing whitespace.
        """
        spans_col, size_col, copies_col, tokens_col = map(
            partial(free_name, self.documents), ("spans", "size", "copies", "tokens")
        )
        epoch_spans = merge_spans(
            self.spans.select(*_DOCUMENT_KEYS, "epoch", "start", "end"),
            *_DOCUMENT_KEYS,
            "epoch",
        )
        doc_spans = epoch_spans.groupBy(*_DOCUMENT_KEYS).agg(
            F.collect_list("spans").alias(spans_col)
        )
        sizes = self.sizes.select(
            *_DOCUMENT_KEYS,
            F.col("size").alias(size_col),
            F.col("copies").alias(copies_col),
        )
        sampled = materialize(lookup_join(doc_spans, sizes, _DOCUMENT_KEYS))
        df = match(
            self.documents, sampled.filter(F.col(copies_col) == 1), "inner", **_keys()
        )
        if not (duplicates := sampled.filter(F.col(copies_col) > 1)).isEmpty():
            deduplicated = match(
                self.documents, duplicates, "inner", **_keys()
            ).dropDuplicates(["doc_id", "source", "text"])
            df = df.union(deduplicated)

        is_fully_sampled = total_span_length(spans_col) == F.col(size_col)
        span_texts = F.transform(
            spans_col,
            lambda span: F.array_join(
                _slice_tokens(tokens_col, span["start"], span["end"]), ""
            ),
        )
        tokens = F.when(
            ~is_fully_sampled,
            F.regexp_extract_all("text", F.lit(_TOKEN_WITH_WHITESPACE_PATTERN), 0),
        )
        return (
            df.withColumn(spans_col, F.explode(spans_col))
            # The explode prevents the optimizer from re-tokenizing the text for every span.
            .withColumn(tokens_col, F.explode(F.array(tokens)))
            .withColumn(
                "text",
                F.when(is_fully_sampled, F.col("text")).otherwise(
                    F.array_join(span_texts, "")
                ),
            )
            .drop(spans_col, size_col, copies_col, tokens_col)
        )


def mix(
    documents: DataFrame,
    weights: Weights | Callable[[Sequence[str | None]], Weights],
    budget: float = 1.0,
    max_epochs: float = 2.0,
    block_tokens: int = 2048,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> Mixture:
    """Sample ``budget`` times the corpus's token count from ``documents`` (doc_id, text, source).

    ``weights`` maps sources to weights, or is a function that builds that mapping from the sorted sources. Sources
    without a weight are not sampled. See ``allocate_budget`` for the per-source targets. Each is met to the token, so a
    source's last block and last draw may be partial. Shards have about ``shard_blocks`` blocks. The result is
    deterministic for the same rows and ``seed``, regardless of partitioning. ``source`` must have low cardinality, as
    each source's size and weight are held on the driver.

    A null source is treated as a separate source and sorted last. Null and blank texts have size 0 and are never
    sampled. Long texts span multiple blocks. Rows are deduplicated on id, source and text; rows that differ in any of
    these are distinct documents, even with the same or a null id. Empty input produces empty DataFrames. Other columns
    are preserved only by ``Mixture.rows``.
    """
    if block_tokens < 1 or shard_blocks < 1 or budget < 0 or max_epochs < 0:
        raise ValueError(
            "block_tokens and shard_blocks must be positive, budget and max_epochs not negative"
        )
    spark = documents.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(_TOKEN_PATTERN)), F.lit(0)).cast(
        "long"
    )
    keys = (key.alias(name) for name, key in _keys().items())
    token_counts = documents.select(
        *keys, F.col("source").cast("string"), size.alias("size")
    )
    sizes = materialize(
        token_counts.groupBy(token_counts.columns).agg(F.count("*").alias("copies"))
    )

    source_sizes = dict(sizes.groupBy("source").agg(F.sum("size")).collect())
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = weights(sources) if callable(weights) else weights
    targets = allocate_budget(
        source_sizes, weights, budget * sum(source_sizes.values()), max_epochs
    )
    source_lookup = literal_table(
        spark,
        [
            (source, source_no, source_sizes[source], targets[source])
            for source_no, source in enumerate(sources)
        ],
        StructType.fromDDL(
            "source string, source_no long, source_size long, target double"
        ),
    )
    sizes = lookup_join(sizes, broadcast_if_small(source_lookup), ["source"])

    quotas = [
        min(round(targets[source]), math.floor(max_epochs * source_sizes[source]))
        for source in sources
    ]
    sampler = _BlockSampler(
        [source_sizes[source] for source in sources],
        quotas,
        block_tokens,
        shard_blocks,
        seed,
    )
    num_partitions = min(
        sampler.sections,
        max(spark.sparkContext.defaultParallelism, sampler.sections // 64),
    )
    slots = spark.range(
        sampler.sections, numPartitions=max(num_partitions, 1)
    ).mapInArrow(
        sampler.slots,
        "shard long, slot long, source_no long, epoch long, block long, length long",
    )
    num_buckets = max(_MIN_BUCKETS, sizes.count() // _DOCUMENTS_PER_BUCKET)
    block_start_in_doc = F.col("block") * block_tokens - F.col("offset")
    spans = (
        _pack(sizes, block_tokens, num_buckets, seed)
        # Force a sort-merge join: Spark would estimate the slots' size from the small input range and broadcast them.
        .join(slots.hint("merge"), ["source_no", "block"])
        .withColumn("position", F.greatest(-block_start_in_doc, F.lit(0)))
        .withColumns(
            {
                "start": F.greatest(block_start_in_doc, F.lit(0)),
                "end": F.least(block_start_in_doc + F.col("length"), "size"),
            }
        )
        .filter(F.col("start") < F.col("end"))
        .select(
            "shard",
            "slot",
            "source",
            "epoch",
            "position",
            *_DOCUMENT_KEYS,
            "start",
            "end",
        )
    )
    return Mixture(documents, sizes.drop("source_no"), spans)


def cycle_weights(*pattern: float) -> Callable[[Sequence[str | None]], Weights]:
    """Return a function that assigns weights to the sorted sources by cycling through ``pattern``."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def allocate_budget(
    sizes: Mapping[str | None, int], weights: Weights, budget: float, max_epochs: float
) -> Weights:
    """Allocate ``budget`` by weight, capping each source at ``max_epochs`` times its size and redistributing the excess."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    targets = dict.fromkeys(sizes, 0.0)
    weighted_sources = sorted(
        filter(weights.get, sizes),
        key=lambda source: (sizes[source] / weights[source], weights[source]),
    )
    remaining_weight = math.fsum(weights[source] for source in weighted_sources)
    for source in weighted_sources:
        share = budget * weights[source] / remaining_weight
        cap = float(max_epochs * sizes[source])
        targets[source] = min(share, cap)
        if share > cap:
            budget = budget - cap
            remaining_weight = remaining_weight - weights[source]
    return targets


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Map each index through the permutation of 0..size-1 determined by ``key``, without a lookup table.

    Uses a Feistel network over the next power of four, with cycle walking until the result is in range.
    """
    half_bits = np.maximum((np.frexp(size - 1)[1] + 1) // 2, 1).astype(np.uint64)
    result = index.astype(np.uint64)
    pending = np.arange(len(index))
    while len(pending):
        bits, round_key = half_bits[pending], key[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = result[pending] >> bits
        right = result[pending] & mask
        for _ in range(6):
            round_key = mix64(round_key + np.uint64(1))
            left, right = right, left ^ (
                mix64(right + round_key) >> np.uint64(32) & mask
            )
        result[pending] = left << bits | right
        pending = pending[result[pending] >= size[pending]]
    return result.astype(np.int64)


def _keys() -> dict[str, Column]:
    return {"doc_id": doc_id(), "text_key": content_hash("source", "text")}


def _slice_tokens(tokens_col: str, start: Column, end: Column) -> Column:
    return F.slice(tokens_col, (start + 1).cast("int"), (end - start).cast("int"))


def _pack(
    sizes: DataFrame, block_tokens: int, num_buckets: int, seed: int
) -> DataFrame:
    """Return one row per document and ``block`` it overlaps, with the document's token ``offset`` in its source.

    Cumulative sums are computed in parallel over hash buckets, so a large source does not overload a single task.
    """
    df = sizes.filter(F.col("size") > 0).select(
        *_DOCUMENT_KEYS, "source", "source_no", "size"
    )
    df = df.withColumn(
        "lane", F.pmod(F.xxhash64(F.lit(seed), *_DOCUMENT_KEYS), F.lit(num_buckets))
    )

    def count_preceding_tokens(window: Window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("size")

    bucket_sizes = df.groupBy("source_no", "lane").agg(F.sum("size").alias("size"))
    bucket_start = count_preceding_tokens(
        Window.partitionBy("source_no").orderBy("lane")
    )
    bucket_offsets = bucket_sizes.select(
        "source_no", "lane", bucket_start.alias("offset")
    )
    bucket_window = Window.partitionBy("source_no", "lane").orderBy(
        F.xxhash64(*_DOCUMENT_KEYS, F.lit(seed)), *_DOCUMENT_KEYS
    )
    blocks = F.expr(
        f"sequence(offset div {block_tokens}, (offset + size - 1) div {block_tokens})"
    )
    return (
        df.join(bucket_offsets, ["source_no", "lane"])
        .withColumn("offset", F.col("offset") + count_preceding_tokens(bucket_window))
        .withColumn("block", F.explode(blocks))
    )


class _BlockSampler:
    """Assigns blocks to slots. Each section of shards gets its exact share of every source and is sampled independently."""

    def __init__(
        self,
        sizes: Sequence[int],
        quotas: Sequence[int],
        block_tokens: int,
        shard_blocks: int,
        seed: int,
    ):
        self.sizes = np.array(sizes, np.int64)
        self.quotas = np.array(quotas, np.int64)
        self.block_tokens = block_tokens
        self.seed = seed % 2**64
        self.blocks = -(-self.sizes // block_tokens)
        full_epochs, remainder = np.divmod(self.quotas, np.maximum(self.sizes, 1))
        self.draws = full_epochs * self.blocks - (-remainder // block_tokens)
        num_shards = math.ceil(self.draws.sum() / shard_blocks)
        self.sections = math.ceil(num_shards / _SHARDS_PER_SECTION)
        self.section_shards = math.ceil(num_shards / max(self.sections, 1))

    def slots(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Stagger the rounding so that the leftover draws of small sources don't all land in the last section.
        rounding_offsets = np.arange(len(self.draws)) % max(self.sections, 1)
        for section in (
            section_id for batch in batches for section_id in batch["id"].to_pylist()
        ):
            rng = np.random.default_rng([self.seed, section])
            next_draw, end_draw = (
                (self.draws * boundary + rounding_offsets) // self.sections
                for boundary in (section, section + 1)
            )
            for shard_index in range(self.section_shards):
                counts = _sample_capped_multinomial(
                    rng,
                    -(
                        (next_draw - end_draw).sum()
                        // (self.section_shards - shard_index)
                    ),
                    end_draw - next_draw,
                )
                source = np.repeat(np.arange(len(counts)), counts)
                shard = np.full(
                    len(source), section * self.section_shards + shard_index
                )
                slot_columns = {
                    "shard": shard,
                    "slot": rng.permutation(len(source)),
                    "source_no": source,
                }
                yield pa.record_batch(
                    slot_columns
                    | self._blocks(source, concat_ranges(next_draw, counts))
                )
                next_draw += counts

    def _blocks(
        self, source: np.ndarray, draw_index: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Map each source's n-th draw to a block. Full blocks are re-permuted every epoch; a partial block comes last."""
        epoch, step = np.divmod(draw_index, self.blocks[source])
        size = self.sizes[source]
        consumed_tokens = step * self.block_tokens
        length = np.minimum(
            np.minimum(size, self.quotas[source] - epoch * size) - consumed_tokens,
            self.block_tokens,
        )
        key = mix64(
            mix64(mix64(source.astype(np.uint64)) + np.uint64(self.seed))
            + epoch.astype(np.uint64)
        )
        block = step.copy()
        is_full = step < size // self.block_tokens
        block[is_full] = permute(
            step[is_full], size[is_full] // self.block_tokens, key[is_full]
        )
        return {"epoch": epoch, "block": block, "length": length}


def _sample_capped_multinomial(
    rng: np.random.Generator, num_slots: int, remaining: np.ndarray
) -> np.ndarray:
    """Sample one shard's per-source counts in proportion to ``remaining``, resampling any draws that exceed it."""
    counts = np.zeros_like(remaining)
    while unfilled_slots := num_slots - counts.sum():
        capacity = remaining - counts
        counts += np.minimum(
            rng.multinomial(unfilled_slots, capacity / capacity.sum()), capacity
        )
    return counts
