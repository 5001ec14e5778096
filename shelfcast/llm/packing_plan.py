"""Shortest-pack-first histogram packing (Krell et al., 2021).

The plan is computed from a histogram of piece lengths rather than from individual pieces. Its size
and cost depend only on the sequence length, not on the corpus size.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import groupby
from typing import NamedTuple

# Maps each packing pattern (piece lengths, descending) to the number of sequences that use it.
Plan = Mapping[tuple[int, ...], int]


class Slot(NamedTuple):
    """Placement of the pieces of one length with ranks in ``[first_rank, end_rank)``.

    They fill consecutive sequences, ``copies`` per sequence, contiguously from ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    copies: int
    first_sequence: int
    first_offset: int


def piece_lengths(num_tokens: int, max_length: int, extra_cuts: int = 0) -> list[int]:
    """Return the lengths of a document's full-length pieces and its remainder.

    Each extra cut splits the largest power of two off the remainder.
    """
    num_full, remainder = divmod(num_tokens, max_length)
    lengths = [max_length] * num_full
    for _ in range(min(extra_cuts, remainder.bit_count())):
        lengths.append(1 << (remainder.bit_length() - 1))
        remainder -= lengths[-1]
    return [*lengths, remainder] if remainder else lengths


def shortest_pack_first(histogram: Mapping[int, int], max_length: int) -> Plan:
    """Assign pieces, longest first, to the shortest packs, opening new packs when none has room."""
    packs: list[tuple[int, tuple[int, ...], int]] = []

    def push_pack(pack_length: int, pattern: tuple[int, ...], count: int) -> None:
        if pattern and count:
            heapq.heappush(packs, (pack_length, pattern, count))

    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and packs and packs[0][0] + length <= max_length:
            pack_length, pattern, count = heapq.heappop(packs)
            num_extended = min(count, remaining)
            push_pack(pack_length + length, (*pattern, length), num_extended)
            push_pack(pack_length, pattern, count - num_extended)
            remaining -= num_extended
        copies = max_length // length
        num_full, remainder = divmod(remaining, copies)
        push_pack(copies * length, (length,) * copies, num_full)
        push_pack(remainder * length, (length,) * remainder, 1)

    plan: Counter = Counter()
    for _, pattern, count in packs:
        plan[pattern] += count
    return plan


def plan_with_fewest_cuts(
    histogram: Mapping[int, int], max_length: int, max_waste: float
) -> tuple[Plan, int]:
    """Return the first ``(plan, extra_cuts)`` whose overhead relative to the minimum sequence count
    is within ``max_waste``. If none qualifies, fall back to the plan with the fewest sequences.
    """
    min_sequences = math.ceil(
        sum(length * count for length, count in histogram.items()) / max_length
    )
    candidates = []
    for extra_cuts in range(max_length.bit_length()):
        split_histogram: Counter = Counter()
        for length, count in histogram.items():
            for piece_length in piece_lengths(length, max_length, extra_cuts):
                split_histogram[piece_length] += count
        plan = shortest_pack_first(split_histogram, max_length)
        candidates.append((plan, extra_cuts))
        if sum(plan.values()) <= math.ceil(min_sequences * (1 + max_waste)):
            break
    return min(candidates, key=lambda candidate: sum(candidate[0].values()))


def iter_slots(plan: Plan) -> Iterator[Slot]:
    """Yield slots mapping each length's rank ranges to the plan's sequences, numbered from 0."""
    next_rank: Counter = Counter()
    sequence_id = 0
    for pattern, count in sorted(plan.items(), reverse=True):
        offset = 0
        for length, group in groupby(pattern):
            copies = len(list(group))
            first_rank = next_rank[length]
            next_rank[length] += copies * count
            yield Slot(
                length, first_rank, next_rank[length], copies, sequence_id, offset
            )
            offset += copies * length
        sequence_id += count
