"""Detect and redact credentials in text.

A single Aho-Corasick pass finds the keywords of all rules. A rule's regex is evaluated only where
one of its keywords starts, and formats with a checksum must also pass checksum validation.
"""

from __future__ import annotations

import hashlib
import re
import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import permutations

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from shelfcast.columns import column
from shelfcast.llm.texts import with_text_results

Span = tuple[str, int, int]

BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "".join(digit for digit in BASE62 if digit not in "0IOl")

_NORMALIZATION_TABLE = bytes(
    48 if chr(byte) in string.hexdigits else byte for byte in bytes(range(256)).lower()
)


def _normalize_for_prefilter(text: str) -> str:
    """Lowercase the text and replace every hex digit with 0, preserving offsets.

    This lets the prefilter match a run of digits as an ordinary keyword.
    """
    return text.encode("ascii", "replace").translate(_NORMALIZATION_TABLE).decode()


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )


def _has_crc32(match: re.Match) -> bool:
    return zlib.crc32(match["body"].encode()) == _decode_base_n(
        match["checksum"], BASE62
    )


def _has_double_sha256(match: re.Match) -> bool:
    data = _decode_base_n(match[0], BASE58).to_bytes(82)
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def _has_luhn_digit(match: re.Match) -> bool:
    digits = [int(digit) for digit in reversed(match[0]) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


@dataclass(frozen=True)
class Rule:
    """A secret detection rule. Every match of ``pattern`` must start with one of ``keywords``.

    Keywords are case-insensitive, and any hex digit in a keyword matches all hex digits. Matches
    are found left to right without overlap, then filtered by ``is_valid``.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    is_valid: Callable[[re.Match], bool] = bool


# Secrets detected by pattern alone.
SHAPE_RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    Rule("access", ("AKIA",), r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", ("0" * 32,), r"[0-9a-f]{32,}"),
)

# Formats with a checksum: GitHub and npm tokens, BIP 32 private keys and payment cards.
CHECKSUM_RULES = (
    Rule(
        "service_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        r"(?:gh[pousr]|npm)_(?P<body>[A-Za-z0-9]{30})(?P<checksum>[A-Za-z0-9]{6})\b",
        _has_crc32,
    ),
    Rule("wallet_key", ("xprv",), rf"xprv[{BASE58}]{{107}}\b", _has_double_sha256),
    Rule(
        "card",
        ("0" * 15, "0000 0000 0000 0000", "0000-0000-0000-0000"),
        r"\b(?<!\d[.,])(?:3[47]\d{13}|[2-6]\d{3}([ -]?)\d{4}\1\d{4}\1\d{4})\b",
        _has_luhn_digit,
    ),
)

RULES = SHAPE_RULES + CHECKSUM_RULES


class Scanner:
    """Scans text for secrets using a set of detection rules."""

    def __init__(self, rules: Sequence[Rule] = RULES) -> None:
        self._rules = tuple(rules)
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        rule_ids_by_keyword = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            keywords = set(map(_normalize_for_prefilter, rule.keywords))
            # Hits are ordered by end offset. Rejecting nested keywords ensures that each rule's
            # hits are also ordered by start offset.
            if not keywords or any(
                inner in outer for inner, outer in permutations(keywords, 2)
            ):
                raise ValueError(
                    f"rule {rule.kind} needs keywords of which none contains another"
                )
            for keyword in keywords:
                rule_ids_by_keyword[keyword].append(rule_id)
        self._keywords = ahocorasick.Automaton()
        for keyword, rule_ids in rule_ids_by_keyword.items():
            self._keywords.add_word(keyword, (len(keyword), rule_ids))
        self._keywords.make_automaton()

    def find(self, text: str) -> list[Span]:
        """Return secrets as (kind, start, end) spans, sorted by start offset, then rule order."""
        hits, resume_at = [], [0] * len(self._rules)
        for last_index, (length, rule_ids) in self._keywords.iter(
            _normalize_for_prefilter(text)
        ):
            start = last_index + 1 - length
            for rule_id in rule_ids:
                pattern = self._patterns[rule_id]
                if start >= resume_at[rule_id] and (
                    match := pattern.match(text, start)
                ):
                    resume_at[rule_id] = match.end()
                    if self._rules[rule_id].is_valid(match):
                        hits.append((start, rule_id, match.end()))
        return [
            (self._rules[rule_id].kind, start, end)
            for start, rule_id, end in sorted(hits)
        ]


def redact(text: str, spans: Sequence[Span], mask: str) -> str:
    """Replace spans with ``mask``, merging overlaps. ``spans`` must be sorted by start offset."""
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def with_secrets(
    docs: DataFrame,
    *,
    text: str = "text",
    rules: Sequence[Rule] = RULES,
    mask: str = "<SECRET>",
) -> DataFrame:
    """Add ``secrets``, an array of (kind, start, end), and ``redacted_text``, without a shuffle.

    Offsets are 0-based code point indices with exclusive ends. Spans of different kinds may
    overlap, and those with the same start follow the order of ``rules``. Texts are scanned in full
    in linear time. Null or empty text has no secrets and is left unchanged. All rows are preserved,
    including duplicates. Columns with the same names are overwritten.
    """
    scanner = Scanner(rules)

    def scan(texts: Sequence[str]) -> Iterator[tuple[list[Span], str | None]]:
        for document in texts:
            spans = scanner.find(document)
            yield spans, redact(document, spans, mask) if spans else None

    schema = "secrets array<struct<kind: string, start: bigint, end: bigint>>, redacted_text string"
    scanned = with_text_results(docs, text, scan, schema)
    return scanned.withColumn("redacted_text", coalesce("redacted_text", column(text)))
