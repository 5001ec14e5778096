"""Detection and removal of benchmark text in training documents.

All benchmark items are indexed in a word-level generalised suffix automaton. Streaming a document
through it gives, at each word, the longest n-gram ending there that also occurs in some item.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    try_divide,
    xxhash64,
)

from shelfcast.columns import column
from shelfcast.llm.texts import (
    document_key,
    unique_column_name,
    sanitize_text,
    with_text_results,
)
from shelfcast.operators.keyed import union_by_name
from shelfcast.storage import materialize

Span = tuple[int, int]

# A word is a sequence of ASCII letters, ASCII digits and non-ASCII characters.
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else 32 for byte in range(256)
).lower()

_MATCHES_SCHEMA = "word_spans array<array<bigint>>, item_ids array<string>"
_FINDINGS_SCHEMA = """
    n_words bigint, n_hit bigint, item_ids array<string>,
    hit_spans array<struct<start: bigint, end: bigint>>, clean_text string
"""


def normalized_words(text: str) -> list[bytes]:
    """Split ``text`` into words, lowercasing ASCII letters only."""
    return text.encode().translate(_NORMALIZATION_TABLE).split()


class SuffixAutomaton:
    """Recognises every word n-gram of the sequences added to it. State 0 is the initial state."""

    def __init__(self) -> None:
        self.edges: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.longest = [0]

    def add(self, words: Iterable[bytes]) -> int:
        """Add a sequence and return the state whose longest n-gram is that sequence."""
        state = 0
        for word in words:
            state = self._extend(state, word)
        return state

    def matches(
        self, words: Iterable[bytes], min_lengths: Sequence[int]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (end, state, length) wherever the longest match reaches ``min_lengths[state]``."""
        edges = self.edges
        link = self.link
        longest = self.longest
        state = length = 0
        for end, word in enumerate(words, 1):
            while (target := edges[state].get(word)) is None and state:
                state = link[state]
                length = longest[state]
            if target is not None:
                state = target
                length += 1
                if length >= min_lengths[state]:
                    yield end, state, length

    def _new_state(self, edges: dict[bytes, int], link: int, longest: int) -> int:
        self.edges.append(edges)
        self.link.append(link)
        self.longest.append(longest)
        return len(self.edges) - 1

    def _extend(self, state: int, word: bytes) -> int:
        if word in self.edges[state]:
            return self._exact_successor(state, word)
        new_state = self._new_state({}, 0, self.longest[state] + 1)
        while state >= 0 and word not in self.edges[state]:
            self.edges[state][word] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: bytes) -> int:
        """Follow a transition, first cloning its target if it also represents longer n-grams."""
        target = self.edges[state][word]
        length = self.longest[state] + 1
        if self.longest[target] == length:
            return target
        clone = self._new_state(dict(self.edges[target]), self.link[target], length)
        self.link[target] = clone
        while state >= 0 and self.edges[state].get(word) == target:
            self.edges[state][word] = clone
            state = self.link[state]
        return clone


class BenchmarkIndex:
    """Matches ``window``-word n-grams of benchmark items. Shorter items must match in full."""

    def __init__(self, items: Iterable[tuple[str, str]], window: int) -> None:
        self._window = window
        self._automaton = automaton = SuffixAutomaton()
        self._short_items: dict[int, set[str]] = defaultdict(set)
        self._window_items: dict[int, set[str]] = defaultdict(set)
        tokenized_items = [(item_id, normalized_words(text)) for item_id, text in items]
        for item_id, words in tokenized_items:
            state = automaton.add(words)
            if 0 < len(words) < window:
                self._short_items[state].add(item_id)

        # For each state, precompute via suffix links: the state for its last `window` words, the
        # nearest state that represents a short item, and the minimum length that counts as a match.
        states = range(len(automaton.link))
        self._window_state = list(states)
        self._short_state = [0] * len(states)
        self._least = [window] * len(states)
        for state in sorted(states[1:], key=automaton.longest.__getitem__):
            link = automaton.link[state]
            if automaton.longest[link] >= window:
                self._window_state[state] = self._window_state[link]
            self._short_state[state] = self._short_state[link]
            self._least[state] = self._least[link]
            if state in self._short_items:
                self._short_state[state] = state
                self._least[state] = min(self._least[link], automaton.longest[state])

        for item_id, words in tokenized_items:
            for _, state, length in automaton.matches(words, self._least):
                if length >= window:
                    self._window_items[self._window_state[state]].add(item_id)

    def search(self, words: Sequence[bytes]) -> tuple[list[Span], set[str]]:
        """Return the matched word spans and the ids of the matching benchmark items."""
        link = self._automaton.link
        longest = self._automaton.longest
        spans = []
        window_states = set()
        short_states = set()
        for end, state, length in self._automaton.matches(words, self._least):
            if length >= self._window:
                spans.append((end - length, end))
                window_states.add(self._window_state[state])
            while state := self._short_state[state]:
                if longest[state] <= length:
                    spans.append((end - longest[state], end))
                    short_states.add(state)
                state = link[state]
        id_sets = [
            *map(self._window_items.get, window_states),
            *map(self._short_items.get, short_states),
        ]
        return _merge_spans(spans), set().union(*id_sets)


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _find_contamination(
    index: BenchmarkIndex, text: str, prior_matches: dict | None
) -> tuple:
    words = normalized_words(text)
    spans, item_ids = index.search(words)
    if prior_matches:
        spans = _merge_spans([*spans, *map(tuple, prior_matches["word_spans"])])
        item_ids.update(prior_matches["item_ids"])
    if not spans:
        return len(words), 0, [], [], None
    word_offsets = [word.span() for word in _WORD.finditer(text)]
    hit_spans = [
        (word_offsets[start][0], word_offsets[end - 1][1]) for start, end in spans
    ]
    bounds = [0, *(offset for span in hit_spans for offset in span), len(text)]
    clean_text = "".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    return (
        len(words),
        sum(end - start for start, end in spans),
        sorted(item_ids),
        hit_spans,
        clean_text,
    )


def _materialize_matches(keyed_docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    def search(texts: Sequence[str]) -> Iterator[tuple]:
        for text in texts:
            spans, item_ids = index.search(normalized_words(text))
            yield spans, sorted(item_ids)

    matches = with_text_results(keyed_docs, "text", search, _MATCHES_SCHEMA).drop(
        "text"
    )
    return materialize(matches.filter(size("word_spans") > 0).distinct())


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    doc_id: str = "doc_id",
    window: int = 13,
    max_coverage: float = 0.05,
    automaton_bytes: int = 2 << 20,
) -> DataFrame:
    """Match whole documents against the items (``item_id``, ``text``) of ``benchmark``.

    A word matches if it is part of a ``window``-word n-gram shared with an item, or of a complete
    occurrence of a shorter item. The following columns are added, overwriting any existing ones:

    - ``n_words``, ``n_hit``: total and matched word counts.
    - ``item_ids``: ids of the matching items, as sorted distinct strings.
    - ``hit_spans``: code point offsets of the matched passages.
    - ``clean_text``: the text with those passages removed.
    - ``contaminated``: whether any words match and their fraction is at least ``max_coverage``.

    A null text has no words, and items without words never match. A null item id is reported as the
    empty string. Every row of ``docs`` is returned, including duplicates.

    Each automaton indexes about ``automaton_bytes`` of item text, which bounds the serialized task
    size. A single automaton needs no shuffle. Larger benchmarks are sharded, with a scan per shard.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    items = benchmark.select(
        sanitize_text("item_id").alias("id"), sanitize_text("text").alias("text")
    )
    total_bytes = items.agg(F.sum(octet_length("text") + octet_length("id"))).first()[0]
    num_shards = math.ceil((total_bytes or 1) / automaton_bytes)

    def build_index(shard: int) -> BenchmarkIndex:
        shard_items = items.filter(
            pmod(xxhash64("id", "text"), lit(num_shards)) == shard
        )
        return BenchmarkIndex(shard_items.distinct().collect(), window)

    prior_col = unique_column_name(docs, "earlier_matches")
    if num_shards == 1:
        docs = docs.withColumn(prior_col, lit(None).cast("string"))
    else:
        key = document_key(doc_id, text)
        keyed_docs = docs.select(key.alias("key"), column(text).alias("text"))
        matches = union_by_name(
            _materialize_matches(keyed_docs, build_index(shard))
            for shard in range(1, num_shards)
        )
        doc_matches = matches.groupBy("key").agg(
            _collect_flattened("word_spans"), _collect_flattened("item_ids")
        )
        prior_matches = doc_matches.select(struct("*").alias(prior_col))
        docs = docs.join(prior_matches, key == col(prior_col)["key"], "left")
    index = build_index(0)

    def scan_batch(
        texts: Sequence[str], batch_matches: Sequence[dict | None]
    ) -> Iterator[tuple]:
        return (
            _find_contamination(index, *document)
            for document in zip(texts, batch_matches)
        )

    annotated = with_text_results(
        docs, text, scan_batch, _FINDINGS_SCHEMA, col(prior_col)
    ).drop(prior_col)
    contaminated = (col("n_hit") > 0) & (try_divide("n_hit", "n_words") >= max_coverage)
    clean_text = coalesce("clean_text", column(text))
    return annotated.withColumns(
        {"clean_text": clean_text, "contaminated": contaminated}
    )


def _collect_flattened(name: str) -> Column:
    return flatten(collect_list(name)).alias(name)
