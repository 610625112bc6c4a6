"""Personal data (PII) detection using fixed rules and a skip-chain conditional random field (CRF).

The CRF labels every token that is capitalized or contains a digit or an at sign. Other tokens only
provide context. Chain edges connect adjacent tokens, and skip edges connect each token to the next similar
one in its document, at any distance. Evidence from a rule match or the context of one mention therefore
propagates to the others, such as a name without its title or a phone number without its country code.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.llm.arrays import (
    TextBuffer,
    binary_array,
    byte_mask,
    hash_byte_strings,
    find_run_offsets,
    splitmix64,
    text_slices,
)
from reelwright.llm.columns import add_arrow_columns, sanitize_utf8
from reelwright.llm.findings import (
    SPANS_TYPE,
    SpanOffsets,
    DetectionRule,
    Span,
    SpansByRow,
    add_findings,
    find_rule_spans,
)
from reelwright.llm.sampling import bounded_sample
from reelwright.llm.skip_chain import FEATURE_BITS, TokenGraph, SkipChainCRF


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char in string.digits]


def _is_card(match) -> bool:
    digits = _extract_digits(match[0])[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_ip(match) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in match[0].split(".")
    )


# The email pattern also consumes a local part with no domain, and the IP pattern only matches from the start
# of a number. Both find the usual matches, but avoid rescanning a long run from each of its characters.
RULES = (
    DetectionRule(
        "email",
        r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(\.[A-Za-z0-9-]+)+)?",
        "@",
        lambda match: bool(match[1]),
    ),
    DetectionRule(
        "ip", r"(?<![0-9])[0-9]+(\.[0-9]+){3}", r"[0-9](\.[0-9]+){3}", _is_ip
    ),
    DetectionRule("card", r"[0-9](?:[ -]?[0-9])+", r"[0-9]([ -]?[0-9]){11}", _is_card),
    DetectionRule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+[0-9]",
        lambda match: 9 <= len(_extract_digits(match[0])) <= 15,
    ),
)
KINDS = (*(rule.kind for rule in RULES), "name")

# Titles and phrases that precede a name, used to label training documents.
_NAME_PREFIX_PATTERN = r"\b(?:(?:Mr|Mrs|Ms|Dr|Prof|Sr|Sra)\.?|Herr|Frau|Mme|name is) "
_PREFIXED_NAME_PATTERN = _NAME_PREFIX_PATTERN + r"(\p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)?)"

_WORD_BYTES = byte_mask(string.ascii_letters + string.digits, non_ascii=True)
_JOINING_BYTES = byte_mask("@._%+-")
_DIGIT_BYTES = byte_mask(string.digits)
_SHAPE_OF_BYTE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"9" * 10 + b"a" * 154,
)


@dataclass(frozen=True)
class PersonalDataModel:
    """A trained CRF, the entity kinds its labels map to, and the probability threshold for predicted spans."""

    field: SkipChainCRF
    kinds: tuple[str, ...]
    min_probability: float

    def spans(
        self, texts: pa.Array, known_spans: SpansByRow
    ) -> Iterator[tuple[int, Span]]:
        """Yield a span for each run of same-label tokens outside ``known_spans``, with its minimum probability."""
        graph, offsets = build_token_graph(texts)
        evidence = offsets.labels(known_spans, self.kinds)
        marginals = self.field.marginals(graph, evidence)
        labels = marginals.argmax(axis=0)
        confidence = marginals.max(axis=0)
        detected = np.flatnonzero(
            (labels > 0) & (confidence >= self.min_probability) & (evidence == 0)
        )
        continues_span = (
            np.isin(detected, graph.edges[0][1])
            & np.isin(detected - 1, detected)
            & (labels[detected] == labels[detected - 1])
        )
        for start, stop in pairwise(find_run_offsets(np.cumsum(~continues_span))):
            nodes = detected[start:stop]
            yield offsets.span(
                self.kinds[labels[nodes[0]] - 1],
                nodes[0],
                nodes[-1],
                confidence[nodes].min(),
            )


def label_by_rules(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Build training rows (``text``, ``spans``) from rule matches and all mentions of any name seen after a title."""

    def label_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
        for texts in text_slices(batches):
            spans = find_rule_spans(texts, RULES)
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, _PREFIXED_NAME_PATTERN)
            ).to_pylist():
                text = texts[row].as_py()
                names = {
                    word
                    for name in regex.findall(_PREFIXED_NAME_PATTERN, text)
                    for word in name.split()
                }
                spans[row] += [
                    Span("name", *match.span())
                    for match in regex.finditer(r"\w+", text)
                    if match[0] in names
                ]
            yield [[spans.get(row, []) for row in range(len(texts))]]

    return add_arrow_columns(
        docs.select(sanitize_utf8(text_col).alias("text")),
        [F.col("text")],
        f"spans {SPANS_TYPE}",
        label_batches,
    )


def fit_personal_data_model(
    labelled_df: DataFrame,
    *,
    max_documents: int = 500,
    max_document_bytes: int = 16_384,
    min_probability: float = 0.8,
) -> PersonalDataModel:
    """Train the CRF on rows of ``text`` and ``spans`` (``kind``, ``start``, ``end``). Custom kinds are supported.

    Training uses a stratified sample of at most ``max_documents`` distinct documents with spans and as many
    without. Documents larger than ``max_document_bytes`` and rows with a null are ignored. A model trained
    without any spans predicts none.
    """
    valid_df = labelled_df.filter(
        (F.octet_length("text") <= max_document_bytes) & F.isnotnull("spans")
    )
    strata_df = valid_df.select(
        sanitize_utf8("text").alias("text"),
        "spans",
        (F.size("spans") > 0).alias("has_spans"),
    )
    sample = sorted(
        bounded_sample(strata_df, max_documents, per="has_spans").collect(),
        key=lambda row: row.text,
    )
    spans = {
        i: [Span(span.kind, span.start, span.end) for span in row.spans]
        for i, row in enumerate(sample)
    }
    kinds = (
        *KINDS,
        *sorted(
            {span.kind for row_spans in spans.values() for span in row_spans}
            - set(KINDS)
        ),
    )
    graph, offsets = build_token_graph(
        pa.array([row.text for row in sample], pa.string())
    )
    crf = SkipChainCRF(len(kinds) + 1)
    crf.fit(graph, offsets.labels(spans, kinds))
    return PersonalDataModel(crf, kinds, min_probability)


def find_personal_data(
    docs: DataFrame, model: PersonalDataModel, *, text_col: str = "text"
) -> DataFrame:
    """Add personal data ``spans`` (as code point offsets) and ``redacted_text``, without a shuffle.

    Rule spans (``by_rule``) are always kept and may overlap across kinds. CRF spans never overlap them.
    Null and empty texts have no spans and are unchanged. Each row is one graph, regardless of its length.
    """
    return add_findings(docs, text_col, RULES, model.spans)


def build_token_graph(texts: pa.Array) -> tuple[TokenGraph, SpanOffsets]:
    """Return the graph of candidate tokens, with features and edges, and the tokens' offsets."""
    buffer = TextBuffer(texts)
    starts, ends = buffer.runs(_token_byte_mask(buffer))
    encoded = buffer.pieces(starts, ends).dictionary_encode()
    vocab = encoded.dictionary.cast(pa.large_string())
    token_ids = encoded.indices.to_numpy()
    is_candidate = pc.match_substring_regex(vocab, r"^\p{Lu}|[0-9@]").to_numpy(False)
    nodes = np.flatnonzero(is_candidate[token_ids])
    offsets = SpanOffsets(buffer, starts[nodes], ends[nodes])

    # Each lookup table ends with a "no token" sentinel for positions outside the document.
    words = np.append(
        hash_byte_strings(pc.utf8_lower(vocab).cast(pa.large_binary())), np.uint64(1)
    )
    shapes, full_shapes, skip_keys = np.zeros((3, len(words)), np.uint64)
    shapes[-1], candidate_ids = 1, np.flatnonzero(is_candidate)
    shapes[candidate_ids], full_shapes[candidate_ids], skip_keys[candidate_ids] = (
        _hash_token_attributes(vocab.take(candidate_ids))
    )
    token_bounds = np.searchsorted(starts, buffer.bounds)

    def token_ids_at(shift: int) -> np.ndarray:
        in_document = (token_bounds[offsets.rows] <= nodes + shift) & (
            nodes + shift < token_bounds[offsets.rows + 1]
        )
        return np.where(in_document, token_ids.take(nodes + shift, mode="clip"), -1)

    def byte_at(positions: np.ndarray, exists: np.ndarray) -> np.ndarray:
        return buffer.data.take(positions, mode="clip").astype(np.uint64) * exists

    current_ids = token_ids[nodes]
    prev_ids = token_ids_at(-1)
    next_ids = token_ids_at(1)
    separator_before = byte_at(ends[nodes - 1], prev_ids >= 0) << 8 | byte_at(
        starts[nodes] - 1, prev_ids >= 0
    )
    separator_after = byte_at(ends[nodes], next_ids >= 0)
    templates = [
        [np.zeros(len(nodes), np.uint64)],
        [words[current_ids]],
        [shapes[current_ids]],
        [full_shapes[current_ids]],
        [words[prev_ids]],
        [words[next_ids]],
        [words[token_ids_at(-2)], words[prev_ids]],
        [shapes[prev_ids], separator_before, shapes[current_ids]],
        [shapes[current_ids], separator_after, shapes[next_ids]],
    ]
    features = np.stack(
        [
            _hash_feature(template_id, parts)
            for template_id, parts in enumerate(templates)
        ]
    )
    chain_indices = np.flatnonzero((np.diff(nodes) == 1) & (np.diff(offsets.rows) == 0))
    order = np.argsort(skip_keys[current_ids], kind="stable")
    skip_indices = np.flatnonzero(
        (np.diff(skip_keys[current_ids][order]) == 0)
        & (np.diff(offsets.rows[order]) == 0)
    )
    return (
        TokenGraph(
            features,
            (
                (chain_indices, chain_indices + 1),
                (order[skip_indices], order[skip_indices + 1]),
            ),
        ),
        offsets,
    )


def _token_byte_mask(buffer: TextBuffer) -> np.ndarray:
    """Return a mask of letters, digits, punctuation inside addresses and numbers, and a number's leading plus sign."""
    data = buffer.data
    # Exclude the UTF-8 sequences of Latin-1, general and CJK punctuation.
    is_three_byte_lead = ((data == 0xE2) | (data == 0xE3)) & buffer.after(data == 0x80)
    is_punct_lead = is_three_byte_lead | (data == 0xC2)
    is_word = _WORD_BYTES[data] & ~(
        is_punct_lead | buffer.before(is_punct_lead | buffer.before(is_three_byte_lead))
    )
    is_joiner = _JOINING_BYTES[data] & buffer.before(is_word) & buffer.after(is_word)
    return is_word | is_joiner | (data == ord("+")) & buffer.after(_DIGIT_BYTES[data])


def _hash_token_attributes(
    tokens: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash each token's short word shape (``Aa``, ``9-9``), full word shape (``999-9999``) and skip-edge key.

    Tokens share a key if they match ignoring case and punctuation, or are numbers with the same last seven digits.
    """
    buffer = TextBuffer(tokens)
    full_shapes = binary_array(
        np.frombuffer(_SHAPE_OF_BYTE, np.uint8)[buffer.data], buffer.bounds
    )
    encoded = full_shapes.dictionary_encode()
    shapes = [
        xxhash.xxh3_64_intdigest(bytes(byte for byte, _ in groupby(shape)))
        for shape in encoded.dictionary.to_pylist()
    ]
    normalized = pc.replace_substring_regex(pc.utf8_lower(tokens), "[@._%+-]", "")
    skip_keys = pc.if_else(
        pc.ascii_is_decimal(normalized),
        pc.utf8_slice_codeunits(normalized, -7),
        normalized,
    ).cast(pa.large_binary())
    return (
        np.array(shapes, np.uint64)[encoded.indices.to_numpy()],
        hash_byte_strings(full_shapes),
        hash_byte_strings(skip_keys),
    )


def _hash_feature(template_id: int, parts: Sequence[np.ndarray]) -> np.ndarray:
    hashed = np.uint64(template_id + 1)
    for part in parts:
        hashed = splitmix64(hashed + part)
    return (hashed >> 64 - FEATURE_BITS).astype(np.int32)
