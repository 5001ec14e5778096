"""Word shingling and MinHash signatures using one-permutation hashing."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest

from shelfcast.llm.texts import mix_hashes, sorted_distinct


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and hashing for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their shingle sets is at least
    ``threshold``. Texts with similarity s share no LSH bucket with a probability of about
    ``(1 - s ** band_bins) ** bands``. By default that is 3e-6 at 0.8 and 4e-13 at 0.9.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_bins: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_bins) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "sizes must be at least 1, and the threshold above 0 and at most 1"
            )

    def shingles(self, text: str) -> np.ndarray:
        """Return the sorted 64-bit hashes of the distinct shingles of ``text``.

        Words are split on ASCII whitespace, and only A to Z are lower-cased. A text shorter than
        the shingle size yields one shingle of all its words, and a text without words yields none.
        """
        words = text.encode().lower().split()
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        n_shingles = max(len(words) - self.shingle_words + 1, 1)
        shingles = mix_hashes(hashes[:n_shingles])
        for offset in range(1, min(self.shingle_words, len(words))):
            shingles = mix_hashes(shingles + hashes[offset : offset + n_shingles])
        return sorted_distinct(shingles)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Split the hash range into bins and return the minimum shingle hash in each.

        An empty bin copies the first non-empty bin in its own random probe order, which is
        optimal densification (Shrivastava, 2017). Requires at least one shingle.
        """
        indices = shingles.searchsorted(self._bin_starts)
        filled = indices < np.append(indices[1:], len(shingles))
        probes = self._probes[~filled]
        indices[~filled] = indices[
            probes[np.arange(len(probes)), filled[probes].argmax(axis=1)]
        ]
        return shingles[indices]

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return the LSH bucket hash for each band of the signature."""
        weighted = self.signature(shingles) * self._multipliers
        return weighted.reshape(self.bands, self.band_bins).sum(axis=1).view(np.int64)

    def are_linked(
        self, n_shared: np.ndarray | int, size_sum: np.ndarray | int
    ) -> np.ndarray | bool:
        """Check whether two sets meet the Jaccard threshold, given their overlap and summed sizes."""
        return n_shared / (size_sum - n_shared) >= self.threshold

    @property
    def _bins(self) -> int:
        return self.bands * self.band_bins

    @cached_property
    def _bin_starts(self) -> np.ndarray:
        return np.array([(i << 64) // self._bins for i in range(self._bins)], np.uint64)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        odd_hashes = [
            xxh3_64_intdigest(b"%d" % i, self.seed) | 1 for i in range(self._bins)
        ]
        return np.array(odd_hashes, np.uint64)

    @cached_property
    def _probes(self) -> np.ndarray:
        return np.argsort(
            mix_hashes(mix_hashes(self._multipliers)[:, None] * self._multipliers),
            axis=1,
        )
