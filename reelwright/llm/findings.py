"""Detect sensitive text spans with fixed rules, add spans predicted by a model, and redact them."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.llm.arrays import TextBuffer, text_slices
from reelwright.llm.columns import add_arrow_columns, sanitize_utf8

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, by_rule: boolean, score: double>>"


class Span(NamedTuple):
    """A code point range ``[start, end)``. Only model-predicted spans have a score."""

    kind: str
    start: int
    end: int
    by_rule: bool = True
    score: float | None = None


SpansByRow = dict[int, list[Span]]


class DetectionRule(NamedTuple):
    """A rule that detects the leftmost non-overlapping matches of ``pattern``, filtered by ``accepts``.

    ``trigger`` is an RE2 prefilter that must match every text containing such a match. It rules out
    the other texts much faster than a backtracking search could.
    """

    kind: str
    pattern: str
    trigger: str
    accepts: Callable[[re.Match], bool] = bool


def find_rule_spans(texts: pa.Array, rules: Sequence[DetectionRule]) -> SpansByRow:
    spans_by_row = defaultdict(list)
    for rule in rules:
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, rule.trigger)
        ).to_pylist():
            matches = filter(
                rule.accepts, re.finditer(rule.pattern, texts[row].as_py(), re.ASCII)
            )
            spans_by_row[row] += [Span(rule.kind, *match.span()) for match in matches]
    return spans_by_row


class SpanOffsets:
    """Maps byte ranges in a text buffer to row indices and code point offsets within each row."""

    def __init__(self, block: TextBuffer, starts: np.ndarray, ends: np.ndarray):
        self._bounds = block.bounds
        self.rows = block.rows_of(starts)
        self.starts, self.ends = block.code_points(self.rows, np.stack([starts, ends]))

    def labels(self, spans_by_row: SpansByRow, kinds: Sequence[str]) -> np.ndarray:
        """Label each range with the 1-based kind index of the span covering its first or last character, or 0 if none."""
        char_labels = np.zeros(self._bounds[-1], np.uint8)
        for row, row_spans in spans_by_row.items():
            row_labels = char_labels[self._bounds[row] : self._bounds[row + 1]]
            for kind, start, end, *_ in row_spans:
                row_labels[start:end] = kinds.index(kind) + 1
        row_offsets = self._bounds[self.rows]
        return np.maximum(
            char_labels[row_offsets + self.starts],
            char_labels[row_offsets + self.ends - 1],
        )

    def span(self, kind: str, first: int, last: int, score: float) -> tuple[int, Span]:
        """Return the row index and a model-predicted span covering ranges ``first`` through ``last``."""
        return int(self.rows[first]), Span(
            kind, int(self.starts[first]), int(self.ends[last]), False, float(score)
        )


def add_findings(
    docs: DataFrame,
    text_col: str,
    rules: Sequence[DetectionRule],
    predict_spans: Callable[[pa.Array, SpansByRow], Iterable[tuple[int, Span]]],
) -> DataFrame:
    """Add ``spans`` from ``rules`` and ``predict_spans``, and ``redacted_text`` with those spans replaced by ``[KIND]``.

    Spans are sorted by start offset, with ties broken by rule order.
    """
    precedence = {rule.kind: index for index, rule in enumerate(rules)}

    def scan_partition(batches: Iterator[pa.Array]) -> Iterator[list]:
        for texts in text_slices(batches):
            spans_by_row = find_rule_spans(texts, rules)
            for row, span in list(predict_spans(texts, spans_by_row)):
                spans_by_row[row].append(span)
            spans = [[]] * len(texts)
            redacted = [None] * len(texts)
            for row, row_spans in spans_by_row.items():
                spans[row] = sorted(
                    row_spans,
                    key=lambda span: (
                        span.start,
                        precedence.get(span.kind, len(rules)),
                    ),
                )
                redacted[row] = _redact(texts[row].as_py(), spans[row])
            yield [spans, redacted]

    # The UDF returns null for texts without findings to avoid serializing them back to the JVM.
    findings_df = add_arrow_columns(
        docs,
        [sanitize_utf8(text_col)],
        f"spans {SPANS_TYPE}, redacted_text string",
        scan_partition,
    )
    return findings_df.withColumn(
        "redacted_text", F.coalesce("redacted_text", text_col)
    )


def _redact(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
