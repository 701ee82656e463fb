"""Two-stage language identification: predict the family, then the language within it.

Families are distinct enough for one-vs-rest linear SVMs. Closely related languages differ in only a few character
n-grams that such a model would underweight, so they are classified by one-vs-one SVM voting.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playledger.llm.arrays import hash_ngrams, mix64, iter_text_slices
from playledger.llm.frames import free_name, map_texts, utf8_bytes
from playledger.llm.linear import (
    SparseRows,
    count_ngrams,
    fit_svm,
    logistic,
    sample_per_label,
)
from playledger.operators.joins import broadcast_if_small
from playledger.runtime import materialize
from playledger.sources.tables import literal_table

UNDETERMINED = "und"

# Closely related languages by their ISO 639-1 codes. Any other language is a family of its own.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}

_CHAR_NGRAM_SIZES = (1, 2, 3, 4)
# Log odds per unit of margin: a margin of 1 corresponds to about 95% confidence.
_MARGIN_SCALE = 3.0


@dataclass(frozen=True)
class LanguageModel:
    """Trained languages grouped by family, with a one-vs-rest SVM per family and a one-vs-one SVM per related pair.

    The first language of each pair is the positive class.
    """

    bits: int
    members: Mapping[str, Sequence[str]]
    family_weights: Mapping[str, np.ndarray]
    pair_weights: Mapping[tuple[str, str], np.ndarray]

    def identify(self, texts: pa.Array) -> pa.Array:
        """Predict the family, language and confidence score of each UTF-8 text."""
        families = np.full(len(texts), None)
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        for row_offset, text_slice in iter_text_slices(texts) if self.members else ():
            vectors = _vectorize(text_slice, self.bits)
            margins = np.array(
                [
                    vectors.margins(self.family_weights[family])
                    for family in self.members
                ]
            )
            best_family = np.where(
                np.bincount(vectors.row, minlength=vectors.count),
                margins.argmax(axis=0),
                -1,
            )
            for family_index, family in enumerate(self.members):
                if (mask := best_family == family_index).any():
                    predictions, confidence = self._vote(
                        vectors.only(mask), self.members[family]
                    )
                    indices = row_offset + np.flatnonzero(mask)
                    families[indices], languages[indices] = family, predictions[mask]
                    scores[indices] = (
                        logistic(_MARGIN_SCALE * margins[family_index]) * confidence
                    )[mask]
        columns = [
            pa.array(families, pa.string()),
            pa.array(languages, pa.string()),
            pa.array(scores),
        ]
        return pa.StructArray.from_arrays(columns, ["family", "lang_pred", "score"])

    def _vote(
        self, vectors: SparseRows, languages: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's language by one-vs-one voting, and its minimum pairwise probability (the tiebreaker)."""
        pairwise_probs = np.ones((len(languages), len(languages), vectors.count))
        for i, j in combinations(range(len(languages)), 2):
            margins = vectors.margins(self.pair_weights[languages[i], languages[j]])
            pairwise_probs[i, j] = logistic(_MARGIN_SCALE * margins)
            pairwise_probs[j, i] = 1 - pairwise_probs[i, j]
        min_probs = pairwise_probs.min(axis=1)
        best_language = ((pairwise_probs > 0.5).sum(axis=1) + min_probs / 2).argmax(
            axis=0
        )
        return (
            np.array(languages, object)[best_language],
            min_probs[best_language, np.arange(vectors.count)],
        )


def train_language_classifier(
    documents: DataFrame,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    sample_rows: int = 1500,
    bits: int = 16,
    cost: float = 1.0,
) -> LanguageModel:
    """Train a language classifier on the ``text`` and ``lang`` columns, fitting each SVM in a separate task.

    Each class of an SVM uses at most ``sample_rows`` distinct, untruncated texts, split evenly among its languages.
    Character n-grams are hashed to ``bits`` bits, which bounds the model size. Rows with a null ``lang``, a null text
    or no letters are skipped, and texts are deduplicated. Empty input produces a model with no languages. Other columns
    are ignored.
    """
    is_valid = F.col("lang").isNotNull() & F.col("text").cast("string").rlike(r"\p{L}")
    examples = documents.filter(is_valid).select(
        F.col("lang").cast("string").alias("label"), utf8_bytes().alias("text")
    )
    sample = materialize(sample_per_label(examples, sample_rows))
    labels = sorted(row.label for row in sample.select("label").distinct().collect())
    family_by_language = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    languages_by_family = defaultdict(list)
    for language in labels:
        languages_by_family[family_by_language.get(language, language)].append(language)

    pairs = [
        pair
        for languages in languages_by_family.values()
        for pair in combinations(languages, 2)
    ]
    binary_problems = [
        (languages, sorted(set(labels) - set(languages)))
        for languages in languages_by_family.values()
    ]
    binary_problems += [([positive], [negative]) for positive, negative in pairs]
    class_assignments = literal_table(
        documents.sparkSession,
        [
            (problem_id, language, sign, max(1, sample_rows // len(class_languages)))
            for problem_id, classes in enumerate(binary_problems)
            for sign, class_languages in zip((1, -1), classes)
            for language in class_languages
        ],
        StructType.fromDDL("contest int, label string, sign int, quota int"),
    )

    def fit(training_data: pa.Table) -> pa.Table:
        training_data = training_data.sort_by(
            [("rank", "ascending"), ("label", "ascending")]
        )
        vectors = [
            vector
            for _, texts in iter_text_slices(training_data["text"])
            for vector in _vectorize(texts, bits).split()
        ]
        weights = fit_svm(vectors, training_data["sign"].to_numpy(), bits, cost)
        return pa.table({"contest": training_data["contest"][:1], "weights": [weights]})

    fitted_models = (
        sample.join(broadcast_if_small(class_assignments), "label")
        .filter(F.col("rank") <= F.col("quota"))
        .repartitionByRange(2 * len(binary_problems) + 1, "contest")
        .groupBy("contest")
        .applyInArrow(fit, "contest int, weights array<float>")
        .toArrow()
        .sort_by("contest")
    )
    weights = [
        model_weights.values.to_numpy() for model_weights in fitted_models["weights"]
    ]
    return LanguageModel(
        bits,
        dict(languages_by_family),
        dict(zip(languages_by_family, weights)),
        dict(zip(pairs, weights[len(languages_by_family) :])),
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``family``, ``lang_pred`` and a confidence ``score`` from 0 to 1, predicted from each row's full ``text``.

    If a text is null or has no letters, or the model has no languages, the prediction is ``und`` with a null family and
    a score of 0. Ties go to the first language in sort order. Duplicate rows get the same prediction, and empty input
    yields no rows. Input columns are preserved, except that any named like the three output columns are overwritten.
    """
    temp_column = free_name(documents, "guess")
    prediction = map_texts(
        model.identify, "family string, lang_pred string, score double"
    )
    fields = {
        field: F.col(temp_column)[field] for field in ("family", "lang_pred", "score")
    }
    return (
        documents.withColumn(temp_column, prediction)
        .withColumns(fields)
        .drop(temp_column)
    )


def _extract_char_ngrams(
    texts: Sequence[bytes],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hashed character n-grams of the lower-cased texts, collapsing each run of non-letters to one separator."""
    strings = [f" {text.decode(errors='replace').lower()} " for text in texts]
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), [len(string) for string in strings]
    )
    is_letter = np.char.isalpha(
        np.arange(code_points.max() + 1, dtype="<u4").view("<U1")
    )[code_points]
    keep_mask = is_letter | np.roll(is_letter, 1)
    has_letters = np.bincount(text_indices[is_letter], minlength=len(texts)) > 0
    keep_mask[np.searchsorted(text_indices, np.flatnonzero(has_letters))] = True
    char_hashes = mix64((code_points * is_letter)[keep_mask].astype(np.uint64))
    text_indices = text_indices[keep_mask]
    for width in _CHAR_NGRAM_SIZES:
        starts, hashes = hash_ngrams(char_hashes, text_indices, width)
        yield text_indices[starts], hashes


def _vectorize(texts: Sequence[bytes], bits: int) -> SparseRows:
    """Build L2-normalised n-gram vectors. Counts are log-scaled so that a heavily repeated word doesn't dominate."""
    counts = count_ngrams(texts, _extract_char_ngrams, bits)
    return counts.unit_length(np.log1p(counts.value, dtype=np.float32))
