"""Brute-force reference implementations of the operators. Documents are (id, text) pairs; results keep input order."""

import base64
import os
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

import numpy as np
import tiktoken

from reelwright.llm.byte_pairs import DEFAULT_RANKS_FILE, SPLIT_PATTERN

NULL_ID_SENTINEL = 2**63 - 1


def rank(doc_id):
    return NULL_ID_SENTINEL if doc_id is None else doc_id


def lower(text):
    return (text or "").encode().lower().decode()


def compute_contamination(docs, items, window=10):
    """Return the word count, contaminated word count and matching benchmark item ids for each document."""

    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    results = []
    sizes = set(map(len, item_ids_by_ngram))
    for _, text in docs:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        results.append(
            (len(words), len(hit_positions), sorted(map(str, matched_ids - {None})))
        )
    return results


def repeated_lines(docs):
    """Return the line count, dropped line count and deduplicated text for each document."""
    doc_lines = [
        [(line, lower(line.strip(" \t\n\v\f\r"))) for line in (text or "").split("\n")]
        for _, text in docs
    ]
    min_rank = {}
    for (doc_id, _), lines in zip(docs, doc_lines):
        for _, key in lines:
            min_rank[key] = min(min_rank.get(key, NULL_ID_SENTINEL), rank(doc_id))
    results = []
    for (doc_id, text), lines in zip(docs, doc_lines):
        kept_lines = [
            line
            for line, key in lines
            if len(key) < 10 or min_rank[key] == rank(doc_id)
        ]
        results.append(
            (len(lines), len(lines) - len(kept_lines), text and "\n".join(kept_lines))
        )
    return results


def shingles(text):
    words = tuple(re.findall(r"[^\x20\x09-\x0D]+", lower(text)))
    return frozenset(
        words[start : start + 5] for start in range(max(len(words) - 4, bool(words)))
    )


def near_duplicates(docs):
    """Return each document's shingle count and the smallest id in its connected component."""
    shingle_sets = [shingles(text) for _, text in docs]
    rows_by_shingle = defaultdict(list)
    for row, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set:
            rows_by_shingle[shingle].append(row)
    overlaps = Counter()
    for rows, count in Counter(map(tuple, rows_by_shingle.values())).items():
        overlaps.update(dict.fromkeys(combinations(rows, 2), count))
    groups = [{row} for row in range(len(docs))]
    for (i, j), overlap in overlaps.items():
        if groups[i] is not groups[j] and 100 * overlap >= 75 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            merged = groups[i] | groups[j]
            for row in merged:
                groups[row] = merged
    return [
        (len(shingle_set), min((docs[row][0] for row in group), key=rank))
        for shingle_set, group in zip(shingle_sets, groups)
    ]


def repeated_spans(docs, min_bytes=50):
    """Return the byte count, removed byte count, removed spans and remaining bytes for each document."""
    texts = [(text or "").encode() for _, text in docs]
    min_rank = {}
    for row in sorted(range(len(docs)), key=lambda row: -rank(docs[row][0])):
        windows = (
            texts[row][start : start + min_bytes]
            for start in range(len(texts[row]) - min_bytes + 1)
        )
        min_rank.update(dict.fromkeys(windows, rank(docs[row][0])))
    results = []
    for (doc_id, _), data in zip(docs, texts):
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - min_bytes + 1):
            if min_rank[data[start : start + min_bytes]] < rank(doc_id):
                removed[start : start + min_bytes] = True
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(data)), removed.tolist().__getitem__
            )
            if is_removed
        ]
        kept_bytes = np.frombuffer(data, np.uint8)[~removed].tobytes()
        results.append(
            (
                len(data),
                int(removed.sum()),
                [(run[0], run[-1] + 1) for run in runs],
                kept_bytes,
            )
        )
    return results


def _find_spans(text, rules):
    matches = [
        (match.start(), rule_index, match.end(), kind)
        for rule_index, (kind, pattern, is_valid) in enumerate(rules)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if is_valid(match)
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(matches)]


def secret_spans(text):
    assignment = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment, lambda match: len(match[2]) >= 6),
        ("access", "AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
        ("hex", "[0-9a-f]+", lambda match: len(match[0]) >= 24),
    ]
    return _find_spans(text, rules)


def personal_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match[0])]

    def is_card_number(match):
        luhn_terms = [
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(match)))
        ]
        return (
            12 <= len(luhn_terms) <= 19
            and sum(value - 9 * (value > 9) for value in luhn_terms) % 10 == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match[0].split("."))) <= 255,
        ),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_card_number),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    ]
    return _find_spans(text, rules)


def nearest(vectors_by_id, query_ids, k):
    """Map each query id to the (id, cosine similarity) pairs of its k nearest neighbours."""
    ids = np.array(list(vectors_by_id))
    matrix = np.array(list(vectors_by_id.values()), float)
    norms = np.sqrt((matrix * matrix).sum(axis=1))
    results = {}
    for query_id in query_ids:
        is_query = ids == query_id
        cosines = (matrix * matrix[is_query]).sum(axis=1) / (norms * norms[is_query])
        order = [
            row for row in np.lexsort((ids, -cosines))[: k + 1] if not is_query[row]
        ]
        results[query_id] = [(ids[row], cosines[row]) for row in order[:k]]
    return results


def make_reference_tokenizer():
    with open(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE), "rb"
    ) as lines:
        ranks = {
            base64.b64decode(token): int(token_rank)
            for token, token_rank in map(bytes.split, lines)
        }
    return tiktoken.Encoding(
        "library", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
