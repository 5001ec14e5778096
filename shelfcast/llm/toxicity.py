"""Toxicity classification based on compression distance.

One Zstandard dictionary is trained on toxic text and one on ordinary text. A window of words is
flagged as suspect if its compression gain (the bytes saved by using the toxic dictionary instead
of the ordinary one) exceeds a calibrated threshold.

Toxic text consists mostly of ordinary words, whose random matches would mask the signal. Each word
and its stems (prefixes) are therefore hashed to fixed-width codes, which prevents partial matches,
and each dictionary is trained only on the discriminative codes for its class.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from operator import itemgetter

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from shelfcast.llm.fitting import fit_logistic, sigmoid
from shelfcast.llm.sampling import SampleLimits, draw_sample
from shelfcast.llm.texts import mix_hashes, sorted_distinct, with_text_results

_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
_CODE_BYTES = 16
_STEM_BYTES = np.arange(4, 9)
_STEM_MASKS = np.array([256 ** int(length) - 1 for length in _STEM_BYTES], np.uint64)

# Minimum document frequency ratio and G statistic for a code to be significant for a class.
_MIN_LIFT = 12
_MIN_EVIDENCE = 8
# Number of matched words at which a training text counts as covered during code selection.
_WORDS_PER_TEXT = 3

_CALIBRATION_FOLDS = 3
# Compressed sizes are whole bytes, so a gain of one may just be rounding.
_THRESHOLDS = (1, 2, 3, 4, 6, 8, 12, 16)

# The fastest strategy that does not skip any codes.
_COMPRESSION = {"strategy": zstandard.STRATEGY_DFAST, "min_match": 7}
_TABLE_SIZES = {"window_log": 17, "hash_log": 16, "chain_log": 16}
# Prepended to every window. The compressible zeros stop the compressor from falling back to a
# raw block when it would only save a single match.
_LEAD_IN = bytes(256)


def _written(codes: np.ndarray) -> bytes:
    """Serialize codes at double width, so a match saves far more bytes than it costs to encode."""
    return np.column_stack([codes, mix_hashes(codes)]).tobytes()


class EncodedText:
    """A text hashed to 8-byte ``codes``: each word's stem hashes, then its full-word hash."""

    def __init__(self, text: str) -> None:
        words = text.lower().encode().translate(_WORD_BYTES).split()
        prefixes = np.array(words, "S8")
        stem_hashes = mix_hashes(
            mix_hashes(prefixes.view("<u8")[:, None] & _STEM_MASKS)
        )
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        is_valid = np.strings.str_len(prefixes)[:, None] >= np.append(_STEM_BYTES, 0)
        self.codes = np.column_stack([stem_hashes, word_hashes])[is_valid]
        self.codes_per_word = np.count_nonzero(is_valid, axis=1).astype(np.uint8)

    @cached_property
    def distinct(self) -> np.ndarray:
        """The sorted distinct codes."""
        return sorted_distinct(self.codes)

    def windows(self, window_words: int) -> Iterator[bytes]:
        """Yield each window's serialized codes, deduplicated to avoid matches within the window."""
        window_ids = (np.arange(len(self.codes_per_word)) // window_words).repeat(
            self.codes_per_word
        )
        _, first_indices = np.unique(
            self.codes + window_ids.astype(np.uint64), return_index=True
        )
        data = _written(self.codes[np.sort(first_indices)])
        ends = np.bincount(window_ids[first_indices]).cumsum() * _CODE_BYTES
        return (data[start:end] for start, end in pairwise([0, *ends.tolist()]))


def _isin_sorted(codes: np.ndarray, sorted_codes: np.ndarray) -> np.ndarray:
    if not sorted_codes.size:
        return np.zeros(len(codes), bool)
    return sorted_codes.take(sorted_codes.searchsorted(codes), mode="clip") == codes


def _significant_codes(
    positives: Sequence[EncodedText], negatives: Sequence[EncodedText]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted codes overrepresented in ``positives``, with their G statistics."""
    codes, pos_counts = np.unique(
        np.concatenate([text.distinct for text in positives]), return_counts=True
    )
    codes = codes[pos_counts > 1]
    pos_counts = pos_counts[pos_counts > 1]
    neg_codes = np.concatenate([text.distinct for text in negatives])
    neg_codes.sort()
    neg_counts = neg_codes.searchsorted(codes, "right") - neg_codes.searchsorted(codes)
    pos_rate = pos_counts / len(positives)
    neg_rate = neg_counts / len(negatives)
    rate = (pos_counts + neg_counts) / (len(positives) + len(negatives))
    g_stats = 2 * (
        pos_counts * np.log(pos_rate / rate)
        + neg_counts * np.log(neg_rate / rate + 1e-12)
    )
    is_significant = (g_stats >= _MIN_EVIDENCE) & (pos_rate >= _MIN_LIFT * neg_rate)
    return codes[is_significant], g_stats[is_significant]


def _select_discriminative_codes(
    positives: Sequence[EncodedText], negatives: Sequence[EncodedText]
) -> np.ndarray:
    """Greedily select codes that cover ``positives``, by descending significance, then length.

    A code only gets credit for uncovered words in texts that are not yet covered. This filters out
    unnecessarily short stems and incidental words from heavily duplicated texts.
    """
    codes, g_stats = _significant_codes(positives, negatives)
    occurrences: list[list[tuple[int, int, int]]] = [[] for _ in codes]
    for text_idx, text in enumerate(positives):
        positions = np.flatnonzero(_isin_sorted(text.codes, codes))
        word_ends = np.cumsum(text.codes_per_word, dtype=int)
        word_indices = word_ends.searchsorted(positions, "right")
        lengths = (
            positions - word_ends[word_indices] + text.codes_per_word[word_indices]
        )
        for code_idx, word_idx, length in zip(
            codes.searchsorted(text.codes[positions]), word_indices, lengths
        ):
            occurrences[code_idx].append((text_idx, word_idx, length))

    selected = []
    covered_words = set()
    coverage = np.zeros(len(positives), int)
    for code_idx in sorted(
        range(len(codes)), key=lambda i: (-g_stats[i], -occurrences[i][0][2])
    ):
        new_words = {
            (text_idx, word_idx) for text_idx, word_idx, _ in occurrences[code_idx]
        } - covered_words
        text_indices = list({text_idx for text_idx, _ in new_words})
        if np.count_nonzero(coverage[text_indices] < _WORDS_PER_TEXT) > 1:
            selected.append(code_idx)
            covered_words |= new_words
            np.add.at(coverage, [text_idx for text_idx, _ in new_words], 1)
    return np.sort(codes[selected])


def _train_dictionary(
    positives: Sequence[EncodedText], negatives: Sequence[EncodedText], size: int
) -> bytes:
    if not positives or not negatives:
        return b""
    selected_codes = _select_discriminative_codes(positives, negatives)
    filtered_codes = (
        text.codes[_isin_sorted(text.codes, selected_codes)] for text in positives
    )
    samples = [_written(codes) for codes in filtered_codes if codes.size]
    try:
        content = zstandard.train_dictionary(
            size, samples, k=64, d=8, split_point=1.0
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails on a few short samples, so use the raw samples as the dictionary.
        content = b"".join(samples)[:size]
    missing_codes = (
        code for code in map(_written, selected_codes[:, None]) if code not in content
    )
    return content + b"".join(missing_codes)


@dataclass(frozen=True)
class Dictionaries:
    """The toxic and ordinary dictionaries, and the window size in words used to compare them."""

    toxic: bytes
    ordinary: bytes
    window_words: int

    @classmethod
    def train(
        cls, examples: Sequence[tuple[EncodedText, bool]], size: int, window_words: int
    ) -> Dictionaries:
        """Train both dictionaries on ``(text, is_toxic)`` pairs."""
        toxic = [text for text, is_toxic in examples if is_toxic]
        ordinary = [text for text, is_toxic in examples if not is_toxic]
        class_pairs = (toxic, ordinary), (ordinary, toxic)
        return cls(
            *(_train_dictionary(pos, neg, size) for pos, neg in class_pairs),
            window_words,
        )

    def gains(self, texts: Iterable[EncodedText]) -> Iterator[np.ndarray]:
        """For each text, yield the bytes saved per window by using the toxic dictionary."""
        # Pad to the same size so both dictionaries get the same tables and differ only in content.
        size = max(len(self.toxic), len(self.ordinary)) + _CODE_BYTES
        padded = (content.rjust(size, b"\0") for content in (self.toxic, self.ordinary))
        compress_toxic, compress_ordinary = (
            _build_compressor(content).compress for content in padded
        )
        for text in texts:
            windows = (_LEAD_IN + window for window in text.windows(self.window_words))
            yield np.array(
                [len(compress_ordinary(w)) - len(compress_toxic(w)) for w in windows]
            )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(**_COMPRESSION, **_TABLE_SIZES)
    # Load as raw content, since a dictionary's entropy tables would bias every window's result.
    dictionary = zstandard.ZstdCompressionDict(
        content + _LEAD_IN, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _extract_features(gains: np.ndarray, threshold: int) -> tuple[float, ...]:
    """Return a bias term and features for the total gain and fraction of suspect windows."""
    suspect = gains[gains > threshold]
    return (
        1.0,
        np.log1p(suspect.sum() / _CODE_BYTES),
        2 * (len(suspect) / (len(gains) + 1)) ** 0.5,
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries, the gain threshold for suspect windows, and logistic regression weights."""

    dictionaries: Dictionaries
    threshold: int
    weights: np.ndarray

    def score(self, texts: Sequence[str]) -> Iterator[tuple[float, np.ndarray]]:
        """Yield each text's toxicity probability and the word offsets of its suspect windows."""
        for gains in self.dictionaries.gains(map(EncodedText, texts)):
            word_offsets = (
                np.flatnonzero(gains > self.threshold) * self.dictionaries.window_words
            )
            log_odds = self.weights @ _extract_features(gains, self.threshold)
            yield float(sigmoid(log_odds)) if gains.size else 0.0, word_offsets


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "toxic",
    text: str = "text",
    doc_id: str = "doc_id",
    window_words: int = 12,
    dictionary_bytes: int = 16 << 10,
    limits: SampleLimits = SampleLimits(),
) -> ToxicityModel:
    """Train and calibrate a model on a sample of documents labelled 1 (toxic) or 0.

    ``limits`` caps the sample size. The threshold and probability are calibrated on out-of-fold
    gains. If there is no labelled text, every text that contains words scores 0.5.
    """
    sample = draw_sample(docs, label, labels, limits, text=text, doc_id=doc_id)
    return fit_on_sample(sample, window_words, dictionary_bytes)


def fit_on_sample(
    sample: Sequence[tuple[str, int]], window_words: int, dictionary_bytes: int
) -> ToxicityModel:
    """Train and calibrate on in-memory ``(text, label)`` pairs. See ``fit_toxicity_model``."""
    examples = [(EncodedText(text), label == 1) for text, label in sample]
    dictionaries = Dictionaries.train(examples, dictionary_bytes, window_words)
    if not examples:
        return ToxicityModel(dictionaries, 0, np.zeros(3))

    gains, labels = [], []
    for fold in range(_CALIBRATION_FOLDS):
        train_set = [
            example
            for i, example in enumerate(examples)
            if i % _CALIBRATION_FOLDS != fold
        ]
        holdout_set = examples[fold::_CALIBRATION_FOLDS]
        fold_dictionaries = Dictionaries.train(
            train_set, dictionary_bytes, window_words
        )
        gains += fold_dictionaries.gains(text for text, _ in holdout_set)
        labels += [is_toxic for _, is_toxic in holdout_set]

    def calibrate(threshold: int) -> tuple[float, ToxicityModel]:
        features = np.array(
            [_extract_features(text_gains, threshold) for text_gains in gains]
        )
        weights, loss = fit_logistic(features, np.array(labels, float), ridge=0.1)
        return loss, ToxicityModel(dictionaries, threshold, weights)

    return min(map(calibrate, _THRESHOLDS), key=itemgetter(0))[1]


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text: str = "text"
) -> DataFrame:
    """Add ``toxicity_score`` (0 to 1) and ``suspect_windows`` (starting word offsets).

    Scores every window of the full text without a shuffle. Null texts and texts with no words
    score 0. All rows are preserved, including duplicates, and existing columns with the same
    names are overwritten.
    """
    schema = "toxicity_score double, suspect_windows array<bigint>"
    return with_text_results(docs, text, model.score, schema)
