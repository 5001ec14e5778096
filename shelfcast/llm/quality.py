"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Each line is labelled good or bad. Emission scores use the features of the line and its neighbours,
and transition weights model dependencies between adjacent labels. A document's quality score is
the expected fraction of its characters that are in good lines.
"""

from __future__ import annotations

import operator
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from shelfcast.llm.fitting import minimize, sigmoid
from shelfcast.llm.sampling import SampleLimits, draw_sample
from shelfcast.llm.texts import with_text_results

# Sentence terminators and other prose punctuation. Any other punctuation counts as a symbol.
_SENTENCE_ENDS = ".!?…。！？"
_PROSE_MARKS = _SENTENCE_ENDS + ",;:'\"()-–—‘’“”«»¿¡、，"

_LETTER, _CAPITAL, _DIGIT, _SPACE, _MARK, _SYMBOL = _KINDS = range(6)


def _classify_char(character: str) -> int:
    if character.isspace():
        return _SPACE
    if character.isupper():
        return _CAPITAL
    if character in _PROSE_MARKS:
        return _MARK
    by_category = {"L": _LETTER, "M": _LETTER, "N": _DIGIT}
    return by_category.get(unicodedata.category(character)[0], _SYMBOL)


# Code points above U+FFFF, which are mostly emoji, are clipped to the last entry.
_CHAR_CLASS_TABLE = np.array(
    [_classify_char(chr(code)) for code in range(1 << 16)], np.uint8
)


def split_lines(text: str) -> list[str]:
    """Return the non-blank lines of ``text``, stripped of leading and trailing whitespace."""
    return [line for line in map(str.strip, text.split("\n")) if line]


def _word_features(line: str) -> tuple[float, ...]:
    words = line.split()
    repeats = sum(map(operator.eq, words, words[1:]))
    return (
        len(words),
        len(set(words)),
        repeats,
        line[0].islower(),
        line[-1] in _SENTENCE_ENDS,
    )


def line_features(lines: Sequence[str]) -> np.ndarray:
    """Extract character class, length, word repetition and sentence boundary features per line."""
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    code_points = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32)
    bins = np.repeat(np.arange(len(lines)) * len(_KINDS), lengths)
    bins += _CHAR_CLASS_TABLE.take(code_points, mode="clip")
    class_counts = np.bincount(bins, minlength=len(lines) * len(_KINDS)).reshape(
        -1, len(_KINDS)
    )
    word_stats = np.array([_word_features(line) for line in lines], float).reshape(
        -1, 5
    )
    num_words, num_distinct, num_repeats, starts_lower, ends_sentence = word_stats.T
    class_features = np.sqrt(class_counts / lengths[:, None])
    log_lengths = [np.log(lengths) / 4 - 1, np.log(lengths / num_words) - 2]
    repetition = [1 - num_distinct / num_words, num_repeats / num_words]
    return np.column_stack(
        [class_features, *log_lengths, *repetition, starts_lower, ends_sentence]
    )


class Chains:
    """A batch of variable-length line sequences concatenated into one array."""

    def __init__(self, lengths: Sequence[int]) -> None:
        lengths = np.asarray(lengths, np.int64)
        starts = lengths.cumsum() - lengths
        self.lines_before = np.arange(lengths.sum()) - np.repeat(starts, lengths)
        self.lines_after = np.repeat(lengths, lengths) - 1 - self.lines_before

    def with_neighbours(self, features: np.ndarray) -> np.ndarray:
        """Append the previous and next lines' features and a bias term.

        At a chain boundary, the line's own features replace those of the missing neighbour.
        """
        idx = np.arange(len(features))
        prev_idx = idx - (self.lines_before > 0)
        next_idx = idx + (self.lines_after > 0)
        bias = np.ones(len(features))
        return np.column_stack([features, features[prev_idx], features[next_idx], bias])

    def forward_backward(
        self, emissions: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each line's forward, backward and marginal label probabilities.

        Both the forward and backward probabilities include the line's own emission.
        """
        forward = _prefix_scan(emissions, transitions, self.lines_before)
        backward = _prefix_scan(emissions[::-1], transitions.T, self.lines_after[::-1])[
            ::-1
        ]
        return forward, backward, _normalize_weights(forward * backward / emissions)


def _normalize_weights(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=tuple(range(1, weights.ndim)), keepdims=True)


def _prefix_scan(
    emissions: np.ndarray, transitions: np.ndarray, position: np.ndarray
) -> np.ndarray:
    """Compute prefix products of each chain's step matrices in O(log n) passes by doubling."""
    products = (
        np.where(position[:, None, None] > 0, transitions, 1.0) * emissions[:, None, :]
    )
    stride = 1
    while (indices := np.flatnonzero(position >= stride)).size:
        products[indices] = _normalize_weights(
            products[indices - stride] @ products[indices]
        )
        stride *= 2
    return _normalize_weights(products[:, 0])


def _emission_probabilities(log_odds: np.ndarray) -> np.ndarray:
    return np.column_stack([sigmoid(-log_odds), sigmoid(log_odds)])


@dataclass(frozen=True)
class QualityModel:
    """CRF feature weights for the good label, and log transition weights (0 = bad, 1 = good)."""

    weights: np.ndarray
    transitions: np.ndarray

    def score(self, texts: Sequence[str]) -> Iterator[tuple[float, np.ndarray]]:
        """Yield each text's quality score and the probability that each of its lines is good."""
        documents = [split_lines(text) for text in texts]
        line_counts = [len(lines) for lines in documents]
        chains = Chains(line_counts)
        features = line_features([line for lines in documents for line in lines])
        emissions = _emission_probabilities(
            chains.with_neighbours(features) @ self.weights
        )
        *_, marginals = chains.forward_backward(emissions, np.exp(self.transitions))
        for lines, line_scores in zip(
            documents, np.split(marginals[:, 1], np.cumsum(line_counts))
        ):
            lengths = [len(line) for line in lines]
            yield min(
                float(line_scores @ lengths) / max(sum(lengths), 1), 1.0
            ), line_scores


def chain_loss(
    model: QualityModel, chains: Chains, features: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood and its gradient (weights first, then transitions)."""
    emissions = _emission_probabilities(features @ model.weights)
    transitions = np.exp(model.transitions)
    forward, backward, marginals = chains.forward_backward(emissions, transitions)
    idx = np.flatnonzero(chains.lines_before)
    log_partition = np.log(
        (forward[idx - 1] @ transitions * emissions[idx]).sum(axis=1)
    ).sum()
    expected = _normalize_weights(
        forward[idx - 1, :, None] * transitions * backward[idx, None, :]
    )
    observed = np.bincount(2 * labels[idx - 1] + labels[idx], minlength=4)
    log_score = (
        np.log(np.choose(labels, emissions.T)).sum()
        + observed @ model.transitions.ravel()
    )
    gradients = [
        features.T @ (marginals[:, 1] - labels),
        expected.sum(axis=0).ravel() - observed,
    ]
    return log_partition - log_score, np.concatenate(gradients)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    text: str = "text",
    doc_id: str = "doc_id",
    ridge: float = 0.02,
    bound: SampleLimits = SampleLimits(rows=1_000, bytes=4 << 20),
) -> QualityModel:
    """Fit the CRF on a sample of documents labelled 1 (good) or 0 (bad), limited by ``bound``.

    Lines inherit their document's label. Documents are concatenated in pairs so that training
    chains include label transitions. If there are no labelled lines, every line scores 0.5.
    """
    sample = draw_sample(docs, label, labels, bound, text=text, doc_id=doc_id)
    documents = [split_lines(document) for document, _ in sample]
    line_counts = [len(lines) for lines in documents]
    chains = Chains(
        [sum(line_counts[i : i + 2]) for i in range(0, len(line_counts), 2)]
    )
    features = chains.with_neighbours(
        line_features([line for doc in documents for line in doc])
    )
    line_labels = np.array([value == 1 for _, value in sample], np.int64).repeat(
        line_counts
    )
    num_docs = max(len(sample), 1)

    def build_model(parameters: np.ndarray) -> QualityModel:
        return QualityModel(
            parameters[:-4], parameters[-4:].reshape(2, 2).clip(-30, 30)
        )

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = chain_loss(
            build_model(parameters), chains, features, line_labels
        )
        penalty = ridge / 2 * parameters @ parameters
        return (loss + penalty) / num_docs, (gradient + ridge * parameters) / num_docs

    return build_model(minimize(objective, features.shape[1] + 4))


def with_quality(
    docs: DataFrame, model: QualityModel, *, text: str = "text"
) -> DataFrame:
    """Add ``quality_score`` (0 to 1) and ``line_scores`` (one per non-blank line).

    Texts are scored in full, without a shuffle. Null, empty or blank text has no lines and scores
    0. All rows are preserved, including duplicates. Columns with the same names are overwritten.
    """
    schema = "quality_score double, line_scores array<double>"
    return with_text_results(docs, text, model.score, schema)
