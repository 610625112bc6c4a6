"""Word shingles and their SuperMinHash signatures (Ertl, 2017)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwright.llm.arrays import (
    TextBuffer,
    byte_mask,
    changes,
    expand_ranges,
    hash_byte_strings,
    splitmix64,
)

_WORD_BYTES = ~byte_mask(" \t\n\v\f\r")
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15

# A slot's value packs a rank into the high bits and a random fraction into the low bits.
_FRACTION_BITS = 40
_ELEMENT_BATCH_SIZE = 1 << 17


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``shingle_size`` words, as sorted 64-bit hashes.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer words produces
    a single shingle, and a text with no words produces none.
    """
    buffer = TextBuffer(pc.ascii_lower(texts))
    starts, ends = buffer.runs(_WORD_BYTES[buffer.data])
    bounds = np.searchsorted(starts, buffer.bounds)
    n_words = np.diff(bounds)
    # Pad each text with zeros so that no shingle crosses into the next text.
    text_starts = bounds[:-1] + np.arange(len(buffer)) * shingle_size
    word_hashes = np.zeros(len(starts) + (len(buffer) + 1) * shingle_size, np.uint64)
    word_hashes[expand_ranges(text_starts, n_words)] = hash_byte_strings(
        buffer.pieces(starts, ends)
    )
    shingles = np.zeros(len(word_hashes) - shingle_size, np.uint64)
    for offset in range(shingle_size):
        shingles = (shingles ^ (shingles >> 32)) * _GOLDEN_GAMMA + word_hashes[
            offset : offset + len(shingles)
        ]
    n_shingles = np.maximum(n_words - shingle_size + 1, n_words > 0)
    sorted_shingles = (
        np.sort(shingles[start : start + count])
        for start, count in zip(text_starts, n_shingles)
    )
    return [hashes[changes(hashes)] for hashes in sorted_shingles]


def compute_minhash_signatures(sets: list[np.ndarray], n_slots: int) -> np.ndarray:
    """Return ``n_slots`` 16-bit values per set. The fraction of matching slots estimates Jaccard similarity.

    Each element generates its own permutation of the slots, with a candidate value ``rank + fraction``
    for each. A slot keeps the minimum. Because an element uses each rank only once, it rarely supplies
    the minimum for two slots, which gives the estimate lower variance than standard MinHash.
    """
    elements = np.concatenate(sets)
    rows = np.repeat(np.arange(len(sets)), [len(hashes) for hashes in sets])
    minima = np.full((len(sets), n_slots), np.iinfo(np.uint64).max)
    for start in range(0, len(elements), _ELEMENT_BATCH_SIZE):
        batch = slice(start, start + _ELEMENT_BATCH_SIZE)
        _update_slot_minima(minima, elements[batch], rows[batch])
    return minima.astype("<u2")


def _update_slot_minima(
    minima: np.ndarray, elements: np.ndarray, rows: np.ndarray
) -> None:
    """Update ``minima`` in place with vectorised Fisher-Yates shuffles, stopping each row once no slot can decrease."""
    n_slots = minima.shape[1]
    permutations = np.tile(
        np.arange(n_slots, dtype=np.min_scalar_type(n_slots - 1)), len(elements)
    )
    offsets = np.arange(len(elements)) * n_slots
    active_rows = rows[changes(rows)]
    for rank in range(n_slots):
        random = splitmix64(elements + np.uint64((rank + 1) * _GOLDEN_GAMMA % 2**64))
        swap_idx = (
            offsets
            + rank
            + (
                (random >> _FRACTION_BITS) * (n_slots - rank) >> 64 - _FRACTION_BITS
            ).astype(np.int64)
        )
        slots = permutations[swap_idx]
        permutations[swap_idx] = permutations[offsets + rank]
        candidates = random & (2**_FRACTION_BITS - 1) | rank << _FRACTION_BITS
        np.minimum.at(minima.reshape(-1), rows * n_slots + slots, candidates)
        is_active = minima[active_rows].max(axis=1) >> _FRACTION_BITS > rank
        if not is_active.any():
            return
        if not is_active.all():
            active_rows = active_rows[is_active]
            element_mask = np.isin(rows, active_rows)
            elements = elements[element_mask]
            rows = rows[element_mask]
            offsets = offsets[element_mask]
