"""A generalised suffix automaton over the words of benchmark items (Blumer et al., 1987)."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwright.llm.arrays import sizes_to_offsets

_ROOT, _NONE = 0, -1


class BenchmarkItem(NamedTuple):
    """A benchmark item. Matching any ``window`` consecutive words of it counts as contamination."""

    item_id: str | None
    words: list[bytes]
    window: int


class SuffixAutomaton:
    """Accepts every contiguous word sequence in an item, and indexes the windows that end in each state.

    Stored in flat arrays that take about 100 bytes per item word.
    """

    def __init__(self, items: Sequence[BenchmarkItem]):
        vocab: dict[bytes, int] = {}
        encoded_items = [
            [vocab.setdefault(word, len(vocab)) for word in item.words]
            for item in items
        ]
        builder = _AutomatonBuilder()
        for word_ids in encoded_items:
            builder.insert(word_ids)
        window_items = defaultdict(set)
        for item, word_ids in zip(items, encoded_items):
            for state in builder.window_states(word_ids, item.window):
                window_items[state, item.window].add(item.item_id)

        self._vocabulary = pa.array(list(vocab), pa.large_binary())
        self._link = np.array(builder.link, np.int32)
        self._depth = np.array(builder.depth, np.int32)
        edges = [
            (state, *edge)
            for state, outgoing in enumerate(builder.edges)
            for edge in sorted(outgoing.items())
        ]
        sources, word_ids, targets = np.array(edges, np.int64).reshape(-1, 3).T
        self._edge_keys = sources * len(vocab) + word_ids
        self._targets = targets.astype(np.int32)
        self._first_edge = sizes_to_offsets(
            [len(outgoing) for outgoing in builder.edges]
        ).astype(np.int32)
        self._chain_windows(window_items)

    def _chain_windows(self, window_items: dict[tuple[int, int], set]) -> None:
        """Build a linked list of the windows on each state's suffix path, longest first."""
        windows = sorted(window_items)
        windows_by_state = defaultdict(list)
        for window_id, (state, _) in enumerate(windows):
            windows_by_state[state].append(window_id)
        self._window_words = np.array([size for _, size in windows], np.int32)
        self._window_items = pa.array(
            [list(window_items[key] - {None}) for key in windows], pa.list_(pa.string())
        )
        self._shorter_window = np.full(len(windows), _NONE, np.int32)
        self._longest_window = np.full(len(self._link), _NONE, np.int32)
        for state in np.argsort(self._depth)[1:].tolist():
            head = self._longest_window[self._link[state]]
            for window_id in windows_by_state.get(state, ()):
                self._shorter_window[window_id], head = head, window_id
            self._longest_window[state] = head

    def items_with(self, window_id: int) -> list[str]:
        return self._window_items[window_id].as_py()

    def occurrences(
        self, words: pa.Array, text_ids: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Stream words through the automaton. ``text_ids`` identifies the text that each word belongs to.

        For each occurrence of a window, yield its start and exclusive end word positions, the
        window id, and the length of the longest match ending at the same position.
        """
        word_ids = pc.fill_null(pc.index_in(words, self._vocabulary), _NONE).to_numpy()
        keys, targets, first_edge = map(
            memoryview, (self._edge_keys, self._targets, self._first_edge)
        )
        link, depth, window_words = map(
            memoryview, (self._link, self._depth, self._window_words)
        )
        longest_window = memoryview(self._longest_window)
        shorter_window = memoryview(self._shorter_window)
        vocab_size = len(self._vocabulary)
        for start, stop in self._stretches(word_ids, text_ids):
            state = match_length = 0
            for end, word_id in enumerate(word_ids[start:stop].tolist(), start + 1):
                while True:
                    key = state * vocab_size + word_id
                    edges_end = first_edge[state + 1]
                    edge = bisect_left(keys, key, first_edge[state], edges_end)
                    if edge < edges_end and keys[edge] == key:
                        break
                    state = link[state]
                    match_length = depth[state]
                state = targets[edge]
                match_length = match_length + 1
                window_id = longest_window[state]
                while window_id != _NONE:
                    if window_words[window_id] <= match_length:
                        yield end - window_words[
                            window_id
                        ], end, window_id, match_length
                    window_id = shorter_window[window_id]

    def _stretches(self, word_ids: np.ndarray, text_ids: np.ndarray) -> list[list[int]]:
        """Return the ranges of in-vocabulary words that could contain a window.

        A match cannot span a bigram that occurs in no item. These boundaries are found in one
        vectorised pass, by taking the automaton's first two transitions from every position.
        """
        if not len(self._window_words):
            return []
        in_vocab = word_ids != _NONE
        bigram_ends = (
            np.flatnonzero(
                in_vocab[:-1] & in_vocab[1:] & (text_ids[:-1] == text_ids[1:])
            )
            + 1
        )
        # The root has an edge for every word, so a word's id is also the index of that edge.
        keys = (
            self._targets[word_ids[bigram_ends - 1]].astype(np.int64)
            * len(self._vocabulary)
            + word_ids[bigram_ends]
        )
        has_edge = (
            self._edge_keys.take(np.searchsorted(self._edge_keys, keys), mode="clip")
            == keys
        )
        bounds = np.delete(np.arange(len(word_ids) + 1), bigram_ends[has_edge])
        is_candidate = in_vocab[bounds[:-1]] & (
            np.diff(bounds) >= self._window_words.min()
        )
        return np.column_stack([bounds[:-1], bounds[1:]])[is_candidate].tolist()


class _AutomatonBuilder:
    """Builds the automaton incrementally. A state's depth is the length of the longest sequence that reaches it."""

    def __init__(self):
        self.edges: list[dict[int, int]] = [{}]
        self.link, self.depth = [_NONE], [0]

    def insert(self, word_ids: list[int]) -> None:
        last = _ROOT
        for word_id in word_ids:
            last = (
                self._exact_successor(last, word_id)
                if word_id in self.edges[last]
                else self._append(last, word_id)
            )

    def window_states(self, word_ids: list[int], window_size: int) -> Iterator[int]:
        """Yield the state for each sliding window of ``window_size`` words in an inserted item."""
        state = _ROOT
        for count, word_id in enumerate(word_ids, 1):
            state = self.edges[state][word_id]
            while self.depth[self.link[state]] >= window_size:
                state = self.link[state]
            if count >= window_size:
                yield state

    def _append(self, last: int, word_id: int) -> int:
        new_state = self._new_state({}, _ROOT, self.depth[last] + 1)
        while last != _NONE and word_id not in self.edges[last]:
            self.edges[last][word_id] = new_state
            last = self.link[last]
        if last != _NONE:
            self.link[new_state] = self._exact_successor(last, word_id)
        return new_state

    def _exact_successor(self, state: int, word_id: int) -> int:
        """Return the successor exactly one level deeper than ``state``, cloning a deeper one if necessary."""
        target = self.edges[state][word_id]
        if self.depth[target] == self.depth[state] + 1:
            return target
        clone = self._new_state(
            dict(self.edges[target]), self.link[target], self.depth[state] + 1
        )
        self.link[target] = clone
        while state != _NONE and self.edges[state].get(word_id) == target:
            self.edges[state][word_id] = clone
            state = self.link[state]
        return clone

    def _new_state(self, edges: dict[int, int], link: int, depth: int) -> int:
        self.edges.append(edges)
        self.link.append(link)
        self.depth.append(depth)
        return len(self.edges) - 1
