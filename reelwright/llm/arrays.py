"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Process texts in slices of about this size to keep temporary arrays small. A single text is never split.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 4096


class TextBuffer:
    """Texts in a contiguous UTF-8 buffer. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``; nulls become empty."""

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.bounds = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def rows_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def before(self, mask: np.ndarray) -> np.ndarray:
        """For each byte, return whether the previous byte is in the same text and set in ``mask``."""
        shifted = np.concatenate([[False], mask])
        shifted[self.bounds] = False
        return shifted[:-1]

    def after(self, mask: np.ndarray) -> np.ndarray:
        """For each byte, return whether the next byte is in the same text and set in ``mask``."""
        shifted = np.concatenate([mask, [False]])
        shifted[self.bounds] = False
        return shifted[1:]

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of maximal runs of bytes set in ``mask``, split at text boundaries."""
        return (
            np.flatnonzero(mask & ~self.before(mask)),
            np.flatnonzero(mask & ~self.after(mask)) + 1,
        )

    def pieces(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the bytes of each range. Ranges must be ascending and non-overlapping."""
        offsets = np.append(np.column_stack([starts, ends]), len(self.data))
        return binary_array(self.data, offsets).take(np.arange(0, len(offsets) - 1, 2))

    def code_points(self, rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions in the buffer to code point offsets within the given texts."""
        continuation_positions = (
            np.flatnonzero(self.data >> 6 == 0b10) if len(rows) else rows
        )
        starts = self.bounds[rows]
        return (
            positions
            - starts
            - (
                np.searchsorted(continuation_positions, positions)
                - np.searchsorted(continuation_positions, starts)
            )
        )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array of the bytes between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def byte_mask(characters: str, non_ascii: bool = False) -> np.ndarray:
    """Build a byte lookup table that flags the ASCII ``characters`` and, optionally, all non-ASCII bytes."""
    mask = np.zeros(256, bool)
    mask[list(characters.encode())] = True
    mask[128:] = non_ascii
    return mask


def slices_by_size(
    sizes: np.ndarray, max_size: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Yield consecutive row slices within ``max_size`` and ``max_rows``. An oversized row gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def byte_sizes(texts: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy()


def text_slices(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Yield the texts of each batch in slices of bounded size."""
    for texts in batches:
        for rows in slices_by_size(byte_sizes(texts)):
            yield texts[rows]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Expand the given ranges into one concatenated array of integers."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from the previous value. The first element is always true."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    return np.append(np.flatnonzero(changes(values)), len(values))


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges and return them in ascending order."""
    order = np.argsort(starts)
    starts = starts[order]
    running_max_ends = np.maximum.accumulate(ends[order])
    is_range_start = np.ones(len(starts), bool)
    is_range_start[1:] = starts[1:] > running_max_ends[:-1]
    return starts[is_range_start], running_max_ends[np.roll(is_range_start, -1)]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_byte_strings(byte_strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each byte string, hashing each distinct value only once."""
    encoded = byte_strings.dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[encoded.indices.to_numpy()]
