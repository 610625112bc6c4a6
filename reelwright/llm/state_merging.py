"""Probabilistic automata over credential characters, learned by merging prefix-tree states.

Implements ALERGIA (Carrasco and Oncina, 1994) in red-blue order. The tree branches on character
classes so that random suffixes leave enough samples per state for comparison. Each state still counts
individual characters, so fixed prefixes are learned character by character.
"""

import math
import string
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

# Hexadecimal letters get their own classes, as does each punctuation mark.
_CLASSES = (
    string.digits,
    "abcdef",
    string.ascii_lowercase[6:],
    "ABCDEF",
    string.ascii_uppercase[6:],
    *"+/_.=-",
)
ALPHABET = "".join(_CLASSES)
END = len(ALPHABET)

SYMBOL_OF_BYTE = np.array(
    [ALPHABET.find(chr(byte)) % (END + 1) for byte in range(256)], np.uint8
)
_CLASS_OF_SYMBOL = [
    *(class_id for class_id, members in enumerate(_CLASSES) for _ in members),
    len(_CLASSES),
]

# Smoothing pseudo-counts: for classes unseen in a state, and for each character within its class.
_CLASS_PRIOR, _CHARACTER_PRIOR = 0.01, 0.5

# Bigram pseudo-counts per preceding symbol, distributed by unigram frequency to avoid overfitting rare symbols.
_CHAIN_PRIOR = 200


@dataclass(frozen=True)
class Automaton:
    """Transition and log2 emission probability tables, indexed by state and symbol. The initial state is 0."""

    successors: np.ndarray
    log_odds: np.ndarray

    def log_likelihood(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the log2 probability of each byte range, vectorised across ranges."""
        states = np.zeros(len(starts), np.int64)
        totals = np.zeros(len(starts))
        active = np.flatnonzero(starts < ends)
        for step in range((ends - starts).max(initial=0)):
            symbols = SYMBOL_OF_BYTE[data[starts[active] + step]]
            totals[active] += self.log_odds[states[active], symbols]
            states[active] = self.successors[states[active], symbols]
            active = active[starts[active] + step + 1 < ends[active]]
        return totals + self.log_odds[states, END]


def build_bigram_automaton(bigram_counts: np.ndarray) -> Automaton:
    """Build a smoothed first-order Markov model from bigram counts. ``END`` is also the start symbol."""
    unigram_counts = bigram_counts.sum(axis=0) + _CHARACTER_PRIOR
    counts = (
        np.roll(bigram_counts, 1, axis=0)
        + _CHAIN_PRIOR * unigram_counts / unigram_counts.sum()
    )
    successors = np.tile(np.roll(np.arange(END + 1), -1), (END + 1, 1))
    return Automaton(successors, np.log2(counts / counts.sum(axis=1, keepdims=True)))


def infer_automaton(examples: Iterable[str], significance: float = 0.01) -> Automaton:
    """Build a prefix tree from the examples and merge states whose suffix distributions don't differ significantly."""
    root = _State()
    for example in examples:
        root.add(example)
    bound_scale = math.sqrt(math.log(2 / significance) / 2)
    # Map finalised (red) states to their ids. Their non-red children are the merge candidates (blue).
    red = {root: 0}
    while candidates := [
        (s, label)
        for s in red
        for label, child in s.children.items()
        if child not in red
    ]:
        parent, label = max(
            candidates, key=lambda edge: edge[0].children[edge[1]].visits
        )
        state = parent.children[label]
        if compatible := [
            other for other in red if _are_compatible(other, state, bound_scale)
        ]:
            parent.children[label] = max(
                compatible,
                key=lambda other: _log_likelihood(other.counts, state.counts),
            )
            _merge_subtree(parent.children[label], state)
        else:
            red[state] = len(red)

    # Unseen classes transition to a sink state that uses the pooled counts of all states.
    successors = [
        [red.get(state.children.get(label), len(red)) for label in _CLASS_OF_SYMBOL]
        for state in red
    ]
    counts = [state.counts for state in red]
    log_probs = [
        _log_probabilities(state_counts)
        for state_counts in [*counts, sum(counts, Counter())]
    ]
    return Automaton(
        np.array([*successors, [len(red)] * (END + 1)]), np.array(log_probs)
    )


class _State:
    def __init__(self):
        self.visits, self.counts = 0, Counter()
        self.children: dict[int, _State] = {}

    def add(self, example: str) -> None:
        state = self
        for symbol in map(ALPHABET.index, example):
            state.visits += 1
            state.counts[symbol] += 1
            state = state.children.setdefault(_CLASS_OF_SYMBOL[symbol], _State())
        state.visits += 1
        state.counts[END] += 1


def _are_compatible(red_state: _State, blue_state: _State, bound_scale: float) -> bool:
    """Check that frequencies agree within the Hoeffding bound, at these states and along all shared paths."""
    stack = [(red_state, blue_state)]
    while stack:
        left, right = stack.pop()
        bound = bound_scale * (left.visits**-0.5 + right.visits**-0.5)
        if bound < 1:
            diffs = (
                _to_dense_counts(left.counts) / left.visits
                - _to_dense_counts(right.counts) / right.visits
            )
            if (
                max(
                    np.abs(diffs).max(),
                    np.abs(np.bincount(_CLASS_OF_SYMBOL, diffs)).max(),
                )
                > bound
            ):
                return False
            shared_labels = left.children.keys() & right.children.keys()
            stack += [
                (left.children[label], right.children[label]) for label in shared_labels
            ]
    return True


def _merge_subtree(target: _State, subtree: _State) -> None:
    stack = [(target, subtree)]
    while stack:
        dst, src = stack.pop()
        dst.visits += src.visits
        dst.counts.update(src.counts)
        for label, child in src.children.items():
            if dst.children.setdefault(label, child) is not child:
                stack.append((dst.children[label], child))


def _log_likelihood(model_counts: Counter, sample_counts: Counter) -> float:
    return float(_log_probabilities(model_counts) @ _to_dense_counts(sample_counts))


def _to_dense_counts(counts: Counter) -> np.ndarray:
    return np.bincount(list(counts), list(counts.values()), END + 1)


def _log_probabilities(counts: Counter) -> np.ndarray:
    by_symbol = _to_dense_counts(counts)
    by_class = np.bincount(_CLASS_OF_SYMBOL, by_symbol) + _CLASS_PRIOR
    smoothed = by_symbol + _CHARACTER_PRIOR
    return np.log2(
        smoothed
        * (by_class / by_class.sum() / np.bincount(_CLASS_OF_SYMBOL, smoothed))[
            _CLASS_OF_SYMBOL
        ]
    )
