"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

For any two positions, there is an offset smaller than the period that moves both to sampled positions.
Once the sampled suffixes are ranked, two suffixes that match for a full period can therefore be ordered
with a single rank comparison, however long their common prefix is. This allows the suffix array to be
built one bucket at a time, without holding all of it in memory.
"""

from collections.abc import Iterator

import numpy as np

from reelwright.llm.arrays import changes

PERIOD = 32

# Every residue modulo PERIOD is the difference of two of these values.
COVER = (0, 1, 2, 3, 7, 11, 19)

BUCKET_SUFFIXES = 1 << 16

_IS_SAMPLED = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, COVER
)
_STEPS_TO_SAMPLE = (_IS_SAMPLED[:, None] & _IS_SAMPLED).argmax(axis=2)


def pack_uint64_windows(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Read the eight bytes at each position as a big-endian uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, ">u8", padded, strides=1).astype(np.uint64)


class SuffixSorter:
    """Sorts suffixes of one byte string, which must be shorter than 2 GB."""

    def __init__(self, data: np.ndarray):
        self._words = pack_uint64_windows(data, PERIOD)
        # Positions past the end get the lowest ranks, in descending order, so shorter suffixes sort first.
        self._ranks = np.append(
            np.zeros(len(data), np.int32), np.arange(PERIOD, 0, -1, dtype=np.int32)
        )
        order = self._by_first_period(
            np.flatnonzero(np.resize(_IS_SAMPLED[0], len(data)))
        )
        self._ranks[order.positions] = order.ranks() + PERIOD + 1
        prefix_length = PERIOD
        while len(order.tied):
            order.refine(self._ranks[order.positions[order.tied] + prefix_length])
            self._ranks[order.positions] = order.ranks() + PERIOD + 1
            prefix_length *= 2

    def buckets(
        self, positions: np.ndarray, bucket_suffixes: int = BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of the given distinct positions in consecutive buckets.

        Buckets hold about ``bucket_suffixes`` entries. Suffixes with the same first eight bytes share a bucket.
        """
        rng = np.random.default_rng(0)
        n_buckets = min(len(positions) // bucket_suffixes + 1, 255)
        sampled_keys = (
            np.sort(self._words[rng.choice(positions, 32 * n_buckets)])
            if len(positions)
            else positions
        )
        bucket_ids = np.searchsorted(
            sampled_keys[32::32], self._words[positions]
        ).astype(np.uint8)
        for bucket_id in np.flatnonzero(np.bincount(bucket_ids)):
            order = self._by_first_period(positions[bucket_ids == bucket_id])
            # The ranks to compare depend on both suffixes, so break ties with a quicksort vectorized across groups.
            while len(order.tied):
                tied_positions = order.positions[order.tied]
                pivots = order.pivots(rng)
                offsets = _STEPS_TO_SAMPLE[tied_positions % PERIOD, pivots % PERIOD]
                order.refine(
                    np.sign(
                        self._ranks[tied_positions + offsets]
                        - self._ranks[pivots + offsets]
                    )
                    + 1
                )
            yield order.positions

    def shares_prefix(self, suffixes: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of suffixes whose first ``length`` bytes match the previous suffix. Requires ``length >= 8``."""
        candidates = np.arange(1, len(suffixes))
        for offset in [length - 8, *range(0, length - 8, 8)]:
            candidates = candidates[
                self._words[suffixes[candidates] + offset]
                == self._words[suffixes[candidates - 1] + offset]
            ]
        return np.bincount(candidates, minlength=len(suffixes)) > 0

    def _by_first_period(self, positions: np.ndarray) -> "_PartialOrder":
        order = _PartialOrder(positions, self._words[positions])
        for offset in range(8, PERIOD, 4):
            order.refine(self._words[order.positions[order.tied] + offset] >> 32)
        return order


class _PartialOrder:
    """Positions sorted by the keys applied so far. ``tied`` holds the indices of unresolved ties."""

    def __init__(self, positions: np.ndarray, keys: np.ndarray):
        self.positions = positions.copy()
        self.tied = np.arange(len(positions))
        self._opens_group = np.zeros(len(positions), bool)
        self._sort_tied(keys)

    def refine(self, keys: np.ndarray) -> None:
        """Sort each group of tied positions by an additional 32-bit key."""
        self._sort_tied(
            np.cumsum(self._opens_group[self.tied], dtype=np.uint64) << 32
            | keys.astype(np.uint64)
        )

    def ranks(self) -> np.ndarray:
        return np.cumsum(self._opens_group)

    def pivots(self, rng: np.random.Generator) -> np.ndarray:
        """Pick a random pivot for each tied group and repeat it for every position in the group."""
        bounds = np.append(np.flatnonzero(self._opens_group[self.tied]), len(self.tied))
        return np.repeat(
            self.positions[self.tied[rng.integers(bounds[:-1], bounds[1:])]],
            np.diff(bounds),
        )

    def _sort_tied(self, keys: np.ndarray) -> None:
        order = np.argsort(keys)
        self.positions[self.tied] = self.positions[self.tied[order]]
        self._opens_group[self.tied] = is_group_start = changes(keys[order])
        self.tied = self.tied[~(is_group_start & np.roll(is_group_start, -1))]
