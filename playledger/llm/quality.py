"""A quality classifier: a support vector machine on naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented by its set of n-grams, weighted by the log ratio of their document frequencies in good and bad
texts. Besides word unigrams and bigrams, the features include *word shape* n-grams, which capture letter case,
punctuation and consecutive repeated words. Shape features generalize to vocabulary and languages not in the labelled data.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.llm.arrays import (
    mark_run_starts,
    hash_ngrams,
    find_text_indices,
    mix64,
    iter_text_slices,
    hash_tokens,
)
from playledger.llm.frames import MAX_BROADCAST_KEYS, doc_id, map_texts, utf8_bytes
from playledger.llm.linear import (
    SparseRows,
    count_ngrams,
    fit_svm,
    logistic,
    sample_per_label,
)
from playledger.operators.joins import broadcast_if_small
from playledger.runtime import materialize

_WORD_NGRAM_SIZES = (1, 2)
_SHAPE_NGRAM_SIZES = (1, 2, 3, 5)
_CALIBRATION_STRIDE = 5
# Prior slope and intercept that regularize calibration when labels are scarce: a margin of 1 gives a probability of 95%.
_CALIBRATION_PRIOR = np.array([3.0, 0.0])

_SPACE, _SYMBOL, _LETTER, _CAPITAL, _DIGIT = range(5)
_BYTE_CLASSES = np.full(256, _LETTER, np.uint8)
_BYTE_CLASSES[:0x80] = _SYMBOL
_BYTE_CLASSES[: ord(" ") + 1] = _SPACE
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _LETTER
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = _CAPITAL
_BYTE_CLASSES[ord("0") : ord("9") + 1] = _DIGIT


@dataclass(frozen=True)
class QualityModel:
    """The log-count ratios, the SVM weights, and the calibration slope and intercept that map a margin to log odds."""

    bits: int
    ratios: np.ndarray
    weights: np.ndarray
    curve: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each UTF-8 text is of good quality."""
        return pa.array(
            logistic(
                np.polyval(
                    self.curve,
                    _compute_margins(texts, self.ratios, self.weights, self.bits),
                )
            )
        )


def train_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 4000,
    bits: int = 18,
    cost: float = 1.0,
) -> QualityModel:
    """Train on the documents that ``labels`` (doc_id, quality) marks as 1 (good) or 0 (bad).

    N-gram counts cover all labelled documents. The SVM is fitted on at most ``sample_rows`` distinct, untruncated texts
    per class. A fifth of that sample is held out from both the counts and the fit to calibrate the score. N-grams are
    hashed to ``bits`` bits, which bounds the model size.

    Rows with a null id or a label other than 0 or 1 are skipped. Null texts are treated as empty. Labels are
    deduplicated, and a document with both labels counts in both classes. With no labels every score is 0.5, and with
    only one class all scores are biased towards it. Other columns are ignored.
    """
    quality = F.col("quality").cast("int")
    valid_labels = labels.filter(quality.isin(0, 1)).select(
        doc_id().alias("doc_id"), quality.alias("label")
    )
    distinct_labels = materialize(valid_labels.distinct())
    texts = documents.select(doc_id().alias("doc_id"), utf8_bytes().alias("text"))
    examples = texts.join(
        broadcast_if_small(distinct_labels, MAX_BROADCAST_KEYS), "doc_id"
    ).select("label", "text")

    partition_counts = examples.mapInArrow(
        partial(_count_partition, bits=bits), "feature long, bad long, good long"
    )
    totals = (
        partition_counts.groupBy("feature")
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        .toArrow()
    )
    counts = np.zeros((2, 1 << bits), np.int64)
    counts[:, totals["feature"].to_numpy()] = (
        totals["bad"].to_numpy(),
        totals["good"].to_numpy(),
    )

    sample = (
        sample_per_label(examples, sample_rows)
        .repartition(1)
        .sortWithinPartitions("rank", "label")
    )
    fit = partial(_fit, counts=counts, bits=bits, cost=cost)
    model_params = sample.mapInArrow(
        fit, "ratios array<float>, weights array<float>, curve array<double>"
    ).toArrow()
    if not len(model_params):
        return QualityModel(
            bits, np.zeros(1 << bits), np.zeros((1 << bits) + 1), _CALIBRATION_PRIOR
        )
    return QualityModel(
        bits, *(column[0].values.to_numpy() for column in model_params.columns)
    )


def score_quality(
    documents: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add a column with the probability that the document is of good quality, based only on its full ``text``.

    Null and blank texts get the score of a text without n-grams. Duplicate rows get the same score, and empty input
    produces empty output. Other columns are preserved, but an existing ``output_col`` is overwritten.
    """
    return documents.withColumn(output_col, map_texts(model.scores, "double"))


def _extract_ngrams(texts: Sequence[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    data = b" ".join(texts) + b" "
    byte_classes = _BYTE_CLASSES[np.frombuffer(data, np.uint8)]
    boundaries = np.flatnonzero(mark_run_starts(np.minimum(byte_classes, _LETTER)))
    token_runs = np.flatnonzero(byte_classes[boundaries] != _SPACE)
    starts = boundaries[token_runs]
    ends = boundaries[token_runs + 1]
    text_indices = find_text_indices(texts, starts)
    hashes = hash_tokens(data.lower(), starts, ends)

    word_indices = np.flatnonzero(byte_classes[starts] >= _LETTER)
    is_repeat = ~(
        mark_run_starts(hashes[word_indices])
        | mark_run_starts(text_indices[word_indices])
    )
    shapes = hashes + np.uint64(1)
    shapes[word_indices] = mix64(
        (
            64 * is_repeat
            + 8 * byte_classes[starts[word_indices]]
            + byte_classes[ends[word_indices] - 1]
        ).astype(np.uint64)
    )
    for values, ngram_sizes in (
        (hashes, _WORD_NGRAM_SIZES),
        (shapes, _SHAPE_NGRAM_SIZES),
    ):
        for n in ngram_sizes:
            positions, ngram_hashes = hash_ngrams(values, text_indices, n)
            yield text_indices[positions], ngram_hashes


def _count_features_by_class(
    examples: Iterable[pa.RecordBatch], bits: int
) -> np.ndarray:
    """Return each feature's document frequency in the bad and good classes."""
    counts = np.zeros(2 << bits, np.int64)
    for batch in examples:
        labels = batch["label"].to_numpy().astype(np.int64)
        for offset, texts in iter_text_slices(batch["text"]):
            rows = count_ngrams(texts, _extract_ngrams, bits)
            np.add.at(counts, labels[offset + rows.row] << bits | rows.feature, 1)
    return counts.reshape(2, -1)


def _count_partition(
    batches: Iterable[pa.RecordBatch], bits: int
) -> Iterator[pa.RecordBatch]:
    bad_counts, good_counts = _count_features_by_class(batches, bits)
    seen_features = np.flatnonzero(bad_counts + good_counts)
    yield pa.record_batch(
        {
            "feature": seen_features,
            "bad": bad_counts[seen_features],
            "good": good_counts[seen_features],
        }
    )


def _vectorize(
    texts: pa.Array | pa.ChunkedArray, ratios: np.ndarray, bits: int
) -> Iterator[SparseRows]:
    for _, text_slice in iter_text_slices(texts):
        rows = count_ngrams(text_slice, _extract_ngrams, bits)
        yield rows.unit_length(ratios[rows.feature])


def _compute_margins(
    texts: pa.Array | pa.ChunkedArray,
    ratios: np.ndarray,
    weights: np.ndarray,
    bits: int,
) -> np.ndarray:
    return np.concatenate(
        [[], *(rows.margins(weights) for rows in _vectorize(texts, ratios, bits))]
    )


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in the good class to that in the bad class.

    Smoothing is proportional to the class totals, so an unseen feature has a log ratio of zero.
    """
    totals = counts.sum(axis=1, keepdims=True) + 1
    log_bad, log_good = np.log(counts / totals + 1 / totals.min())
    return (log_good - log_bad).astype(np.float32)


def _fit(
    batches: Iterable[pa.RecordBatch], counts: np.ndarray, bits: int, cost: float
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    sample = pa.Table.from_batches(batches)
    is_holdout = sample["rank"].to_numpy() % _CALIBRATION_STRIDE == 0
    training = sample.filter(~is_holdout)
    holdout = sample.filter(is_holdout)
    ratios = log_count_ratios(
        counts - _count_features_by_class(holdout.to_batches(), bits)
    )
    rows = [
        row
        for vectors in _vectorize(training["text"], ratios, bits)
        for row in vectors.split()
    ]
    weights = fit_svm(rows, 2 * training["label"].to_numpy() - 1, bits, cost)
    calibration = _calibrate(
        _compute_margins(holdout["text"], ratios, weights, bits),
        holdout["label"].to_numpy(),
    )
    yield pa.record_batch(
        {"ratios": [ratios], "weights": [weights], "curve": [calibration]}
    )


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit Platt scaling with a unit-variance Gaussian prior. An upper bound on the Hessian keeps the updates stable."""
    inputs = np.column_stack([margins, np.ones(len(margins))])
    inv_hessian_bound = np.linalg.inv(inputs.T @ inputs / 4 + np.eye(2))
    coefs = _CALIBRATION_PRIOR
    for _ in range(2000):
        coefs = coefs - inv_hessian_bound @ (
            inputs.T @ (logistic(inputs @ coefs) - labels) + coefs - _CALIBRATION_PRIOR
        )
    return coefs
