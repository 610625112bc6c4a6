"""Merge the BPE tokens of a long word's segments into the encoding of the whole word.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding of its
own text. Errors can therefore only occur at segment boundaries. A window of tokens around each boundary
is re-encoded, and the result is accepted once its first and last tokens are unchanged.
"""

from collections.abc import Callable, Iterator

Tokens = list[int]
BoundaryWindow = tuple[int, ...]

# Initial number of tokens that a window includes on each side of a boundary.
_CONTEXT_TOKENS = 4


def merge_segment_tokens(
    words: list[list[Tokens]], reencode: Callable[[list[BoundaryWindow]], list[Tokens]]
) -> list[Tokens]:
    """Merge each word's segments into a single token list. The input token lists are modified in place.

    Segments are merged pairwise, level by level, and calls to ``reencode`` are batched across a level's boundaries.
    """
    cache: dict[BoundaryWindow, Tokens] = {}
    while merges := [
        _merge_segment_pair(left, right, cache)
        for segments in words
        for left, right in zip(segments[::2], segments[1::2])
    ]:
        while pending := {
            merge: window for merge in merges if (window := next(merge, None))
        }:
            merges, windows = list(pending), list(set(pending.values()))
            cache.update(zip(windows, reencode(windows), strict=True))
        words = [segments[::2] for segments in words]
    return [segments[0] for segments in words]


def _merge_segment_pair(
    left: Tokens, right: Tokens, cache: dict[BoundaryWindow, Tokens]
) -> Iterator[BoundaryWindow]:
    """Merge ``right`` into ``left`` in place, yielding each window that the caller must encode and add to ``cache``.

    In a run of one repeated character the boundary shifts to the end of the run, but the same few windows recur.
    """
    n_consumed, lookback = 0, _CONTEXT_TOKENS
    while n_consumed < len(right):
        window = (*left[-lookback:], *right[n_consumed : n_consumed + _CONTEXT_TOKENS])
        if window not in cache:
            yield window
        tokens = cache[window]
        if lookback < len(left) and tokens[0] != window[0]:
            lookback *= 2
            continue
        left[-lookback:] = tokens
        n_consumed = n_consumed + _CONTEXT_TOKENS
        lookback = _CONTEXT_TOKENS
        if tokens[-1] == window[-1]:
            break
    left += right[n_consumed:]
