"""Detect credentials using fixed rules and formats learned from labelled examples.

The rules require a recognisable context or a known pattern. Their matches, or any other labelled
credentials, train one probabilistic automaton per kind, which recognises the format in any context: a key
first seen after ``token =`` is also detected on its own or in a URL query string.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.llm.arrays import TextBuffer, byte_mask, expand_ranges, text_slices
from reelwright.llm.columns import sanitize_utf8
from reelwright.llm.findings import (
    SpanOffsets,
    DetectionRule,
    Span,
    SpansByRow,
    add_findings,
    find_rule_spans,
)
from reelwright.llm.sampling import bounded_sample
from reelwright.llm.state_merging import (
    ALPHABET,
    END,
    SYMBOL_OF_BYTE,
    Automaton,
    build_bigram_automaton,
    infer_automaton,
)
from reelwright.storage import ScratchDir

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""

# An assignment's span runs from its keyword to the end of its value.
RULES = (
    DetectionRule(
        "assign",
        _ASSIGNMENT_PATTERN,
        _ASSIGNMENT_PATTERN,
        lambda match: len(match[2]) >= 6,
    ),
    DetectionRule("access", "AKIA[A-Z0-9]+", "AKIA", lambda match: len(match[0]) >= 20),
    DetectionRule("hex", "[0-9a-f]{24,}", "[0-9a-f]{24}"),
)
_KINDS = [rule.kind for rule in RULES]

# Length limits for training examples. Shorter strings carry too little information to identify a format.
MIN_LENGTH, MAX_LENGTH = 12, 512
MIN_EXAMPLES = 5

# How far a candidate's log-likelihood may fall below the examples' 5th percentile, in bits per character.
_TOLERANCE = 0.25

# Factor by which a candidate may be shorter than the shortest example or longer than the longest.
_LENGTH_SLACK_FACTOR = 1.25

_BODY_BYTES = byte_mask(ALPHABET.replace(".", "").replace("=", ""))


@dataclass(frozen=True)
class Format:
    """The automaton for one credential kind, with its length bounds and minimum log2 likelihood per character."""

    kind: str
    automaton: Automaton
    shortest: float
    longest: float
    least_per_character: float

    @classmethod
    def learn(cls, kind: str, examples: list[str]) -> "Format":
        automaton = infer_automaton(sorted(examples))
        buffer = TextBuffer(pa.array(examples))
        lengths = np.diff(buffer.bounds)
        per_char_scores = (
            automaton.log_likelihood(buffer.data, buffer.bounds[:-1], buffer.bounds[1:])
            / lengths
        )
        min_score = np.quantile(per_char_scores, 0.05) - _TOLERANCE
        return cls(
            kind,
            automaton,
            lengths.min() / _LENGTH_SLACK_FACTOR,
            lengths.max() * _LENGTH_SLACK_FACTOR,
            min_score,
        )


@dataclass(frozen=True)
class SecretModel:
    """Learned credential formats, plus a background automaton of the corpus's non-secret tokens."""

    formats: tuple[Format, ...]
    ordinary: Automaton
    min_bits: float

    def spans(
        self, texts: pa.Array, known_spans: SpansByRow
    ) -> Iterator[tuple[int, Span]]:
        """Yield tokens outside ``known_spans`` that match a format, scored by log2 likelihood ratio."""
        buffer = TextBuffer(texts)
        starts, ends = _find_candidate_tokens(buffer)
        lengths = ends - starts
        ratios = np.full((len(self.formats), len(starts)), -np.inf)
        for ratio, fmt in zip(ratios, self.formats):
            indices = np.flatnonzero(
                (fmt.shortest <= lengths) & (lengths <= fmt.longest)
            )
            scores = fmt.automaton.log_likelihood(
                buffer.data, starts[indices], ends[indices]
            )
            is_match = scores >= fmt.least_per_character * lengths[indices]
            indices = indices[is_match]
            ratio[indices] = scores[is_match] - self.ordinary.log_likelihood(
                buffer.data, starts[indices], ends[indices]
            )
        is_secret = ratios.max(axis=0, initial=-np.inf) >= self.min_bits
        offsets = SpanOffsets(buffer, starts[is_secret], ends[is_secret])
        ratios = ratios[:, is_secret].T
        for i in np.flatnonzero(offsets.labels(known_spans, _KINDS) == 0):
            yield offsets.span(
                self.formats[ratios[i].argmax()].kind, i, i, ratios[i].max()
            )


def fit_secret_model(
    docs: DataFrame,
    credentials: DataFrame | None = None,
    *,
    max_examples: int = 500,
    min_bits: float = 12.0,
    text_col: str = "text",
) -> SecretModel:
    """Learn formats from rule matches in ``docs`` and optional labelled ``credentials`` (``kind``, ``value``).

    Each kind's automaton is fitted on at most ``max_examples`` distinct values and requires ``MIN_EXAMPLES``.
    A model with no formats adds no findings. Nulls are ignored. The background model is fitted on all
    documents. A token is a secret if a format's likelihood ratio against it is at least ``2 ** min_bits``.
    """
    texts = docs.select(sanitize_utf8(text_col).alias("text"))
    with ScratchDir(docs.sparkSession) as scratch:
        train_df = scratch.store(
            texts.mapInArrow(
                _extract_training_data,
                "kind string, value string, pair bigint, n bigint",
            )
        )
        bigram_counts = np.zeros((END + 1) ** 2)
        for bigram, count in (
            train_df.filter("n > 0").groupBy("pair").sum("n").collect()
        ):
            bigram_counts[bigram] = count
        labelled_df = train_df.select("kind", "value")
        if credentials is not None:
            labelled_df = labelled_df.union(credentials.select("kind", "value"))
        is_valid = F.isnotnull("kind") & F.col("value").rlike(
            rf"\A[{ALPHABET}]{{{MIN_LENGTH},{MAX_LENGTH}}}\z"
        )
        sample_df = bounded_sample(
            labelled_df.filter(is_valid).distinct(), max_examples, per="kind"
        )
        examples = sorted(
            sample_df.groupBy("kind").agg(F.collect_list("value")).collect()
        )
    formats = tuple(
        Format.learn(kind, values)
        for kind, values in examples
        if len(values) >= MIN_EXAMPLES
    )
    return SecretModel(
        formats, build_bigram_automaton(bigram_counts.reshape(END + 1, -1)), min_bits
    )


def find_secrets(
    docs: DataFrame, model: SecretModel, *, text_col: str = "text"
) -> DataFrame:
    """Add the ``spans`` of all secrets, as code point offsets, and the ``redacted_text``, without a shuffle.

    Rule spans (``by_rule``) are always kept and may overlap across kinds. Model spans never overlap
    them. Null and empty texts have no spans and are left unchanged. Each row is processed independently.
    """
    return add_findings(docs, text_col, RULES, model.spans)


def _find_candidate_tokens(buffer: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
    """Find runs of credential characters, allowing dots only inside a token and equals signs only at its end."""
    is_body = _BODY_BYTES[buffer.data]
    is_equals = buffer.data == ord("=")
    after_body = buffer.before(is_body)
    before_body = buffer.after(is_body)
    is_padding = is_equals & ~before_body
    starts, ends = buffer.runs(
        is_body | is_padding | (buffer.data == ord(".")) & after_body & before_body
    )
    long_enough = ends - starts >= MIN_LENGTH
    return starts[long_enough], ends[long_enough]


def _extract_training_data(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the kind and final token of each rule span, then character bigram counts for non-secret tokens."""
    schema = pa.schema(
        {"kind": pa.string(), "value": pa.string(), "pair": pa.int64(), "n": pa.int64()}
    )
    bigram_counts = np.zeros((END + 1) ** 2, np.int64)
    for texts in text_slices(batch["text"] for batch in batches):
        buffer, rule_spans = TextBuffer(texts), find_rule_spans(texts, RULES)
        starts, ends = _find_candidate_tokens(buffer)
        offsets, tokens = SpanOffsets(buffer, starts, ends), buffer.pieces(starts, ends)
        is_secret = offsets.labels(rule_spans, _KINDS) > 0
        token_by_end = {
            (offsets.rows[i], offsets.ends[i]): tokens[i].as_py()
            for i in np.flatnonzero(is_secret)
        }
        examples = {
            (span.kind, token_by_end.get((row, span.end)))
            for row, spans in rule_spans.items()
            for span in spans
        }
        yield pa.RecordBatch.from_pylist(
            [{"kind": kind, "value": value} for kind, value in examples], schema
        )
        symbols = SYMBOL_OF_BYTE[buffer.data]
        symbols[expand_ranges(starts[is_secret], (ends - starts)[is_secret])] = END
        symbols = np.insert(symbols, buffer.bounds, END).astype(np.int16)
        bigram_counts += np.bincount(
            symbols[:-1] * (END + 1) + symbols[1:], minlength=len(bigram_counts)
        )
    # Skip the last bigram, (END, END), which would represent an empty token.
    count_rows = [
        {"pair": bigram, "n": bigram_counts[bigram]}
        for bigram in np.flatnonzero(bigram_counts[:-1])
    ]
    yield pa.RecordBatch.from_pylist(count_rows, schema)
