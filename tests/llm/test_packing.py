"""Test token IDs against the tokenizer, plans against greedy packing, and the packing round trip."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast.llm import jobs
from shelfcast.llm.packing import (
    Packing,
    assemble_sequences,
    default_tokenizer,
    pack_pieces,
)
from shelfcast.llm.packing_plan import (
    plan_with_fewest_cuts,
    shortest_pack_first,
    iter_slots,
)
from shelfcast.llm.tokens import Encoder
from tests.llm.corpus import documents, make_text
from tests.support import run_sql

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\xa0",
    "\u2003",
    "\x1c",
    "a",
    "the",
    "'s",
    "'",
    "7",
    "é",
    "字",
    "😀",
    "<|endoftext|>",
]


@cache
def both_encoders(name="byte_bpe_50k.json"):
    path = Path(default_tokenizer()).with_name(name)
    return Encoder(path.read_text(encoding="utf-8")), Tokenizer.from_file(str(path))


def reference_token_ids(text):
    return [*both_encoders()[1].encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
@example(texts=["a  ", "b", "", " " * 5000, " " + "x" * 5000])
def test_encoder_matches_reference_tokenizer(name, texts):
    encoder, tokenizer = both_encoders(name)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids.tolist() for ids in encoder.encode(pa.array(["skipped", *texts])[1:])
    ] == expected


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 16), st.integers(1, 20)))
def test_plan_matches_worst_fit_decreasing(histogram):
    sequence_lengths = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if sequence_lengths and min(sequence_lengths) + length <= 16:
            sequence_lengths[sequence_lengths.index(min(sequence_lengths))] += length
        else:
            sequence_lengths.append(length)
    plan = shortest_pack_first(histogram, 16)
    assert sorted(map(sum, Counter(plan).elements())) == sorted(sequence_lengths)
    assert {slot.length: slot.end_rank for slot in iter_slots(plan)} == histogram


def test_plan_size_does_not_grow_with_corpus_size():
    histogram = {length: 10**12 // length for length in range(1, 513)}
    assert len(shortest_pack_first(histogram, 512)) <= 3 * 512


def test_documents_are_split_further_only_to_reduce_padding():
    assert plan_with_fewest_cuts({1100: 500, 948: 500}, 2048, 0.02) == (
        {(1100, 948): 500},
        0,
    )
    plan, extra_cuts = plan_with_fewest_cuts({1100: 1000}, 2048, 0.02)
    assert (sum(plan.values()), extra_cuts) == (539, 1)


@pytest.mark.usefixtures("uncoalesced")
@pytest.mark.parametrize(
    "texts",
    [
        [None, "", *(make_text(n % 50, n) for n in range(300)), make_text(5000, 1)],
        [make_text(11, 1)] * 200,
    ],
    ids=["mixed lengths", "one awkward length"],
)
def test_packing_round_trips_every_document(spark, texts):
    packing = Packing(max_length=64, pad_id=7)
    sequences = assemble_sequences(
        pack_pieces(documents(spark, texts), packing), packing
    ).collect()
    tokens_by_doc = defaultdict(dict)
    for row in sequences:
        *pieces, padding = np.split(row.input_ids, np.cumsum(row.lengths))
        assert list(padding) == (
            [] if row.n_tokens.bit_count() == 1 else [7] * (64 - row.n_tokens)
        )
        for doc_id, start, token_ids in zip(row.doc_ids, row.starts, pieces):
            tokens_by_doc[doc_id].update(enumerate(token_ids, start))
    assert tokens_by_doc == {
        doc_id: dict(enumerate(reference_token_ids(text)))
        for doc_id, text in enumerate(texts)
    }
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))
    total_tokens = sum(map(len, tokens_by_doc.values()))
    assert (
        sum(row.n_tokens for row in sequences)
        == total_tokens
        > 0.97 * 64 * len(sequences)
    )


@pytest.mark.parametrize(("text", "length"), [("a a a", 4), ("a a", 2048)])
def test_sequence_with_power_of_two_length_is_not_padded(spark, text, length):
    sequences_df = assemble_sequences(
        pack_pieces(documents(spark, [text]), Packing()), Packing()
    )
    assert len(sequences_df.first().input_ids) == length


def test_manifest_covers_every_token_once_with_little_padding(spark, medium_dir):
    doc_rows = run_sql("FROM documents", medium_dir).to_pylist()
    tokens_by_doc = {
        row["doc_id"]: np.array(reference_token_ids(row["text"]), "<u4")
        for row in doc_rows
    }
    pieces = jobs.packing_manifest(spark, medium_dir).collect()
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces):
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert max(
        sequence_lengths.values()
    ) <= 2048 and sequence_lengths.total() > 0.99 * 2048 * len(sequence_lengths)
