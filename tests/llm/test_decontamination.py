"""Test the suffix automaton against a brute-force search for every benchmark n-gram."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.decontamination import (
    BenchmarkIndex,
    normalized_words,
    with_contamination,
)
from shelfcast.session import create_small_dataframe
from tests.llm.corpus import LONG_TEXT, documents, make_text, words

ITEM_SCHEMA = "item_id bigint, text string"


def sentence_strategy(max_words):
    return st.lists(st.sampled_from("abc"), max_size=max_words)


@settings(max_examples=1500, deadline=None, derandomize=True)
@given(
    st.lists(sentence_strategy(9), max_size=6), sentence_strategy(30), st.integers(1, 5)
)
def test_spans_and_item_ids_match_brute_force(items, document, window):
    expected_positions, expected_ids = set(), set()
    for item_id, item in enumerate(items):
        width = min(window, len(item))
        ngrams = [
            item[start : start + width]
            for start in range(len(item) - width + 1)
            if item
        ]
        for start in range(len(document)):
            if document[start : start + width] in ngrams:
                expected_positions.update(range(start, start + width))
                expected_ids.add(str(item_id))
    index = BenchmarkIndex(
        [(str(n), " ".join(item)) for n, item in enumerate(items)], window
    )
    spans, ids = index.search(normalized_words(" ".join(document)))
    assert ([pos for span in spans for pos in range(*span)], ids) == (
        sorted(expected_positions),
        expected_ids,
    )


def test_normalization_lowercases_and_splits_ascii_only():
    assert normalized_words("It's É—x_1") == [b"it", b"s", "É—x".encode(), b"1"]


@pytest.mark.parametrize(
    "automaton_bytes", [10_000, 90], ids=["one automaton", "several"]
)
def test_reports_coverage_and_removes_contaminated_spans(spark, automaton_bytes):
    item = words(20, 1)
    quote = " ".join(item[2:15])
    items = [
        (10, " ".join(item)),
        (10, " ".join(item)),
        (9, quote),
        (None, "Short one"),
        (3, "?"),
        (4, None),
    ]
    texts = [
        f"😀 {quote.upper()}; short, ONE! End",
        " ".join(item[:12]),
        f"{quote} {make_text(247, 2)}",
        f"{quote} {make_text(248, 2)}",
        f"{LONG_TEXT} {quote}",
        None,
        "",
    ]
    docs = documents(spark, texts)
    benchmark = create_small_dataframe(spark, items, ITEM_SCHEMA)
    rows = sorted(
        with_contamination(docs, benchmark, automaton_bytes=automaton_bytes).collect()
    )
    assert [
        (row.n_words, row.n_hit, row.item_ids, row.contaminated) for row in rows
    ] == [
        (17, 15, ["", "10", "9"], True),
        (12, 0, [], False),
        (260, 13, ["10", "9"], True),
        (261, 13, ["10", "9"], False),
        (180_013, 13, ["10", "9"], False),
        (0, 0, [], False),
        (0, 0, [], False),
    ]
    assert rows[0].hit_spans == [(2, len(texts[0]) - 5)]
    assert [rows[n].clean_text for n in (0, 1, 4, 5)] == [
        "😀 ! End",
        texts[1],
        f"{LONG_TEXT} ",
        None,
    ]


def test_empty_benchmark_matches_nothing(spark):
    row = with_contamination(
        documents(spark, ["a b"]), create_small_dataframe(spark, [], ITEM_SCHEMA)
    ).first()
    assert (row.n_words, row.n_hit, row.clean_text) == (2, 0, "a b")
