"""Batch text encoding into the token IDs defined by a ``tokenizers`` file."""

from __future__ import annotations

import json
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

# Pre-tokenization regex that byte-level BPE applies before merging bytes.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A byte-level vocabulary maps these bytes to themselves and the rest to code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_UNPRINTABLE_BYTE = dict(
    enumerate(sorted(set(range(0x100)) - set(_PRINTABLE)), 0x100)
)

# Lookup table of UTF-8 leading bytes that never start a whitespace character.
_STARTS_WORD = np.isin(
    np.arange(256), [*range(0x21, 0x80), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_LONGEST_PLAIN_WORD = 256


def _get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``strings`` and their zero-based boundary offsets."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class Encoder:
    """Batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    Byte-level BPE never merges across the space before a word, so texts are split there and each
    distinct word is encoded once per batch. Plain words take a fast path through ``tiktoken`` with
    the same merges, and the rest fall back to the tokenizer. Other tokenizer types encode each
    text without splitting.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._ranks = _byte_level_ranks(json.loads(tokenizer_json))

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, loaded lazily."""
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _merger(self) -> tuple[tiktoken.Encoding, np.ndarray]:
        token_lengths = np.zeros(max(self._ranks.values()) + 1, np.int64)
        token_lengths[list(self._ranks.values())] = [
            len(token) for token in self._ranks
        ]
        options = {
            "pat_str": _PRETOKENIZE_PATTERN,
            "mergeable_ranks": self._ranks,
            "special_tokens": {},
        }
        return tiktoken.Encoding("words", **options), token_lengths

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token IDs for each text. ``texts`` must not contain nulls."""
        if not self._ranks:
            return [
                np.array(self._by_tokenizer(text), np.uint32)
                for text in texts.to_pylist()
            ]
        data, offsets = _get_bytes_and_offsets(texts.cast(pa.large_string()))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: max(len(data) - 1, 0)] = (data[:-1] == 0x20) & _STARTS_WORD[
            data[1:]
        ]
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        text_ends = encoded.offsets.to_numpy()[word_offsets.searchsorted(offsets[1:])]
        return np.split(encoded.values.to_numpy(), text_ends)[:-1]

    def _by_tokenizer(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = _get_bytes_and_offsets(words)
        starts, lengths = offsets[:-1], np.diff(offsets)
        is_plain = (data[starts] == 0x20) & _STARTS_WORD[data[starts + (lengths > 1)]]
        is_plain &= lengths <= _LONGEST_PLAIN_WORD
        for added_token in self.tokenizer.get_added_tokens_decoder().values():
            is_plain &= ~np.asarray(pc.match_substring(words, added_token.content))

        encoding, token_lengths = self._merger
        data, offsets = _get_bytes_and_offsets(words.filter(is_plain))
        ids = encoding.encode_to_numpy(data.tobytes().decode(), disallowed_special=())
        token_offsets = np.cumsum(token_lengths[ids]).searchsorted(offsets, "right")
        plain_ids = pa.LargeListArray.from_arrays(token_offsets, ids)
        fallback_ids = [
            self._by_tokenizer(word) for word in words.filter(~is_plain).to_pylist()
        ]
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays(
            [plain_ids, pa.array(fallback_ids, plain_ids.type)]
        ).take(indices)


def _byte_level_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to IDs, or return None unless this is plain byte-level BPE in merge order."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    added = config.get("added_tokens", [])
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported))
        or any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in added
        )
    ):
        return None
    vocab = model["vocab"]
    byte_tokens = [token for token in vocab if len(token) == 1]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if (
        len(byte_tokens) != 256
        or (np.diff([vocab[token] for token in merged_tokens]) <= 0).any()
    ):
        return None
    tokens = [*byte_tokens, *merged_tokens]
    return {
        token.translate(_CODEPOINT_TO_UNPRINTABLE_BYTE).encode("latin-1"): vocab[token]
        for token in tokens
    }
