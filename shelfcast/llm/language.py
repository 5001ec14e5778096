"""Language identification by kernel ridge regression on a string kernel.

The kernel counts the character n-grams, of all lengths up to a limit, that two texts share,
normalised so that self-similarity is 1. A few landmark texts approximate the training set (the
Nystroem method), and a one-vs-rest regression is fitted for each language.

Binary presence features ignore frequency, so one foreign quotation could outweigh a long text.
Texts are therefore split into short segments, which are combined by length-weighted voting.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import batched, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from shelfcast.columns import column
from shelfcast.llm.sampling import SampleLimits, draw_sample
from shelfcast.llm.texts import sorted_distinct, with_text_results

UNDETERMINED = "und"

_GRAM_BITS = 22
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SEGMENT_CHARACTERS = 256
_TEXTS_PER_BATCH = 64

# Added to the score denominator, so that a text unlike every landmark gets a low score.
_NO_LANGUAGE_OUTPUT = 0.02


def hash_char_ngrams(text: str, max_length: int) -> np.ndarray:
    """Return the distinct hashes of the lower-cased n-grams of 1 to ``max_length`` characters."""
    code_points = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    hashes = [code_points * _HASH_MULTIPLIER]
    for length in range(1, max_length):
        prefixes = hashes[-1][:-1]
        hashes.append(
            ((prefixes ^ (prefixes >> 15)) + code_points[length:]) * _HASH_MULTIPLIER
        )
    return sorted_distinct(np.concatenate(hashes) >> (32 - _GRAM_BITS))


def split_segments(text: str) -> list[str]:
    """Split ``text`` into one or more short segments of roughly equal length."""
    n_segments = len(text) // _SEGMENT_CHARACTERS + 1
    bounds = (len(text) * i // n_segments for i in range(n_segments + 1))
    return [text[start:end] for start, end in pairwise(bounds)]


@dataclass(frozen=True)
class NgramVocabulary:
    """The n-grams of the landmarks. Out-of-vocabulary n-grams never add to a kernel value."""

    grams: np.ndarray
    longest: int

    @cached_property
    def rows(self) -> np.ndarray:
        """Lookup table from a hash to its index in ``grams``, or -1 if it is absent."""
        lookup = np.full(1 << _GRAM_BITS, -1, np.int32)
        lookup[self.grams] = np.arange(len(self.grams))
        return lookup

    def product(self, texts: Sequence[str], matrix: np.ndarray) -> np.ndarray:
        """Multiply the texts' L2-normalised presence vectors by a matrix with a row per n-gram."""
        batches = batched(texts, _TEXTS_PER_BATCH)
        return np.concatenate([self._block_product(batch, matrix) for batch in batches])

    def _block_product(self, texts: Sequence[str], matrix: np.ndarray) -> np.ndarray:
        ngram_sets = [hash_char_ngrams(text, self.longest) for text in texts]
        sizes = np.array([len(ngrams) for ngrams in ngram_sets])
        rows = self.rows[np.concatenate(ngram_sets)]
        # Only n-grams in this batch get a column. Out-of-vocabulary ones map to the last column.
        in_batch = np.zeros(len(self.grams) + 1, bool)
        in_batch[rows] = in_batch[-1] = True
        columns = np.cumsum(in_batch) - 1
        presence = np.zeros((len(texts), columns[-1] + 1), np.float32)
        presence[np.repeat(np.arange(len(texts)), sizes), columns[rows]] = 1
        products = presence[:, :-1] @ matrix[in_batch[:-1]].astype(
            np.float32, copy=False
        )
        return products / np.sqrt(np.maximum(sizes, 1))[:, None]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    ``weights`` is the landmarks' presence matrix times the regression coefficients, so that one
    matrix product evaluates both the kernel and the regression.
    """

    languages: tuple[str, ...]
    space: NgramVocabulary
    weights: np.ndarray

    def predict(self, texts: Sequence[str]) -> Iterator[tuple[str, float]]:
        """Yield each text's language and score (its mean share of the positive segment outputs)."""
        segmented = [split_segments(text) for text in texts]
        offsets = np.cumsum([0, *map(len, segmented[:-1])])
        outputs = self.space.product(
            [s for segments in segmented for s in segments], self.weights
        )
        clipped = np.maximum(outputs, 0)
        votes = clipped / (clipped.sum(axis=1, keepdims=True) + _NO_LANGUAGE_OUTPUT)
        for text, segments, totals in zip(
            texts, segmented, np.add.reduceat(votes, offsets)
        ):
            if self.languages and any(map(str.isalpha, text)):
                yield self.languages[totals.argmax()], float(totals.max()) / len(
                    segments
                )
            else:
                yield UNDETERMINED, 0.0


def fit_language_model(
    docs: DataFrame,
    *,
    text: str = "text",
    language: str = "lang",
    longest_gram: int = 4,
    landmarks: int = 256,
    ridge: float = 0.01,
    sample_limits: SampleLimits = SampleLimits(rows=2_000, bytes=4 << 20),
) -> LanguageModel:
    """Fit a language classifier on a sample of ``docs`` capped by ``sample_limits``.

    Rows with no language label or no letters are ignored. If no rows remain, the model has no
    languages.
    """
    has_letter = column(text).rlike(r"\p{L}")
    labelled = docs.filter(has_letter).withColumn(
        language, column(language).cast("string")
    )
    sample = draw_sample(labelled, language, bound=sample_limits, text=text)
    return fit_on_sample(sample, longest_gram, landmarks, ridge)


def fit_on_sample(
    sample: Sequence[tuple[str, str]], longest_gram: int, landmarks: int, ridge: float
) -> LanguageModel:
    """Fit a language classifier on in-memory (text, label) pairs."""
    if not sample:
        return LanguageModel(
            (), NgramVocabulary(np.empty(0, np.uint32), longest_gram), np.empty((0, 0))
        )
    texts, labels = zip(
        *((s, label) for text, label in sample for s in split_segments(text))
    )
    languages = tuple(sorted(set(labels)))

    landmark_indices = np.linspace(
        0, len(texts) - 1, min(landmarks, len(texts))
    ).astype(int)
    ngram_sets = [
        hash_char_ngrams(texts[landmark], longest_gram) for landmark in landmark_indices
    ]
    vocabulary = NgramVocabulary(
        sorted_distinct(np.concatenate(ngram_sets)), longest_gram
    )
    presence = np.zeros((len(vocabulary.grams), len(ngram_sets)), bool)
    for landmark, ngrams in enumerate(ngram_sets):
        presence[vocabulary.rows[ngrams], landmark] = True
    norms = np.sqrt(presence.sum(axis=0))

    kernel = vocabulary.product(texts, presence) / norms
    penalty = ridge * kernel[landmark_indices] + 1e-8 * np.eye(len(ngram_sets))
    one_hot_labels = np.equal.outer(
        np.array(labels, object), np.array(languages, object)
    )
    coefficients = np.linalg.solve(
        kernel.T @ kernel + penalty, kernel.T @ one_hot_labels
    )

    weights = np.zeros((len(vocabulary.grams), len(languages)))
    for ngrams, row in zip(ngram_sets, coefficients / norms[:, None]):
        weights[vocabulary.rows[ngrams]] += row
    # Copy the vocabulary to drop its cached lookup table, which is faster to rebuild in each task
    # than to transfer.
    return LanguageModel(languages, replace(vocabulary), weights.astype(np.float32))


def with_language(
    docs: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1), computed on the full text without a shuffle.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model
    has no languages. Ties are broken alphabetically. All rows are returned, including duplicates,
    and existing columns with these names are replaced.
    """
    return with_text_results(
        docs, text, model.predict, "lang_pred string, lang_score double"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text: str = "text",
    languages: Sequence[str] | None = None,
    min_score: float = 0.4,
) -> DataFrame:
    """Keep the rows predicted as one of ``languages`` with a score of at least ``min_score``.

    Rows are returned unchanged. By default all of the model's languages are accepted.
    """
    rows = docs.select(struct("*").alias("row"), column(text).alias("text"))
    is_accepted = col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    is_confident = col("lang_score") >= min_score
    return with_language(rows, model).filter(is_accepted & is_confident).select("row.*")
