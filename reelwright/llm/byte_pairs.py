"""Byte-level BPE encoding and decoding, run as DuckDB queries inside each Spark partition.

Each partition opens its own in-memory database with the vocabulary and the merge table. The distinct
words of each Arrow batch are expanded to one row per token position, and a recursive query merges
each word's leftmost lowest-ranked pair until no merge applies. No shuffle is required.

The query scans all of a word's rows once per merge, so long words are encoded in segments and then
re-encoded around the segment boundaries. This produces the same tokens in nearly linear time.
"""

import base64
import os
from collections.abc import Iterator
from functools import cached_property
from itertools import accumulate, pairwise

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.llm.arrays import (
    TextBuffer,
    binary_array,
    sizes_to_offsets,
    byte_sizes,
    slices_by_size,
    text_slices,
)
from reelwright.llm.columns import add_arrow_columns, sanitize_utf8
from reelwright.llm.seams import BoundaryWindow, Tokens, merge_segment_tokens

DEFAULT_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern that splits text into words. Must match the one used to build the rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Segment length for long words. Affects performance only, not the output.
SEGMENT_BYTES = 64
_ROWS_PER_QUERY = 1 << 18

_MERGE_PAIRS_SQL = """
WITH RECURSIVE tokens(word, place, token, successor, rank, finished) AS (
    SELECT word, place, token, successor, rank, false
    FROM word_bytes LEFT JOIN merges USING (token, successor)
    UNION ALL
    SELECT word, place, token, successor, rank, finished
    FROM (
        SELECT word,
               CASE WHEN place > chosen THEN place - 1 ELSE place END AS place,
               CASE WHEN place = chosen + 1 THEN merged ELSE token END AS token,
               CASE WHEN place = chosen - 1 THEN merged ELSE successor END AS successor,
               merged IS NULL AS finished
        FROM tokens
        JOIN (
            SELECT word, (best >> 32)::INT AS merged, (best & 4294967295)::INT AS chosen
            FROM (
                SELECT word, min((rank::BIGINT << 32) + place) AS best
                FROM tokens WHERE NOT finished GROUP BY word
            )
        ) USING (word)
        WHERE place IS DISTINCT FROM chosen
    ) LEFT JOIN merges USING (token, successor)
)
SELECT word, token FROM tokens WHERE finished ORDER BY word, place
"""

_DECODE_TOKENS_SQL = """
SELECT text_no, unhex(string_agg(spelling, '' ORDER BY place)) AS decoded, count(*) AS n_known
FROM text_tokens JOIN vocabulary USING (token)
GROUP BY text_no
"""


class Vocabulary:
    """BPE tokens and the merge table of all pairs that concatenate to another token. A token's rank is its id."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self.spellings = pa.array(list(ranks), pa.large_binary())
        self.ids = pa.array(list(ranks.values()), pa.int32())
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self.merges = pa.table(
            list(np.array(merges, np.int32).reshape(-1, 3).T),
            ["token", "successor", "rank"],
        )

    @classmethod
    def read(cls, path: str | None = None) -> "Vocabulary":
        """Read a local file of base64 tokens and their ranks, by default the multilingual one in ``TOKENIZER_DIR``."""
        if path is None:
            if "TOKENIZER_DIR" not in os.environ:
                raise ValueError(
                    "Name a rank file, or set TOKENIZER_DIR to the folder that holds it"
                )
            path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
        with open(path, "rb") as lines:
            return cls(
                {
                    base64.b64decode(token): int(rank)
                    for token, rank in filter(None, map(bytes.split, lines))
                }
            )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    text_col: str = "text",
    round_trip: bool = False
) -> DataFrame:
    """Add a ``token_ids`` column. With ``round_trip``, also add the ``decoded`` bytes in the same pass.

    Each match of ``SPLIT_PATTERN`` is encoded independently, as in tiktoken. There are no special
    tokens. Null and empty texts produce no tokens, and there is no limit on text or word length.
    """

    def encode_partition(batches: Iterator[pa.Array]) -> Iterator[list]:
        codec = BpeCodec(vocabulary)
        for texts in batches:
            for ids in codec.encode(texts):
                yield [ids, codec.decode(ids)] if round_trip else [ids]

    schema = (
        "token_ids array<int>, decoded binary" if round_trip else "token_ids array<int>"
    )
    return add_arrow_columns(docs, [sanitize_utf8(text_col)], schema, encode_partition)


def decode(
    df: DataFrame, vocabulary: Vocabulary, *, ids_col: str = "token_ids"
) -> DataFrame:
    """Add a binary ``decoded`` column, which is null if the id list is null or contains a null or unknown id."""

    def decode_partition(batches: Iterator[pa.Array]) -> Iterator[list]:
        codec = BpeCodec(vocabulary)
        for ids in batches:
            for chunk in slices_by_size(_list_sizes(ids), _ROWS_PER_QUERY):
                yield [codec.decode(ids[chunk])]

    return add_arrow_columns(
        df, [F.col(ids_col).cast("array<int>")], "decoded binary", decode_partition
    )


class BpeCodec:
    """BPE encoder and decoder for a single partition."""

    def __init__(self, vocabulary: Vocabulary, stretch_bytes: int = SEGMENT_BYTES):
        self._vocabulary = vocabulary
        self._stretch_bytes = stretch_bytes
        self._split = regex.compile(SPLIT_PATTERN).findall

    @cached_property
    def _database(self) -> duckdb.DuckDBPyConnection:
        connection = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        tokens = pa.table(
            {"token": self._vocabulary.ids, "bytes": self._vocabulary.spellings}
        )
        connection.from_arrow(tokens).select("token, hex(bytes) AS spelling").create(
            "vocabulary"
        )
        connection.from_arrow(self._vocabulary.merges).create("merges")
        return connection

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield token ids for one chunk of texts at a time. Phrases and words are deduplicated before encoding."""
        buffers = [TextBuffer(chunk) for chunk in text_slices([texts])]
        phrase_offsets = [_find_phrase_boundaries(buffer) for buffer in buffers]
        phrases, indices = _dictionary_encode(
            [
                binary_array(buffer.data, offsets)
                for buffer, offsets in zip(buffers, phrase_offsets)
            ]
        )
        text_offsets = [
            np.searchsorted(offsets, buffer.bounds)
            for buffer, offsets in zip(buffers, phrase_offsets)
        ]
        del phrase_offsets
        phrase_tokens = self._encode_phrases(phrases)
        for chunk_indices, chunk_offsets in zip(indices, text_offsets):
            yield _merge_lists_by_offsets(
                phrase_tokens.take(chunk_indices), chunk_offsets
            )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        sizes, tokens = _list_sizes(ids), ids.flatten()
        text_indices = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
        positions = np.arange(len(tokens), dtype=np.int32)
        result = self._query(
            _DECODE_TOKENS_SQL,
            "text_tokens",
            {"text_no": text_indices, "place": positions, "token": tokens},
        )
        result = result.take(
            pc.index_in(np.arange(len(ids), dtype=np.int32), result["text_no"])
        )
        all_ids_known = pc.equal(
            pc.fill_null(result["n_known"], 0), pc.list_value_length(ids)
        )
        return pc.if_else(
            all_ids_known, pc.fill_null(result["decoded"], b""), None
        ).combine_chunks()

    def _encode_phrases(self, phrases: pa.Array) -> pa.ListArray:
        word_lists = [
            pa.array(
                map(self._split, phrases[chunk].cast(pa.string()).to_numpy(False)),
                pa.list_(pa.large_string()),
            )
            for chunk in _query_slices(phrases)
        ]
        words, indices = _dictionary_encode(
            [lists.values.cast(pa.large_binary()) for lists in word_lists]
        )
        word_tokens = self._encode_words(words)
        return _concat_list_arrays(
            [
                _merge_lists_by_offsets(word_tokens.take(chunk_indices), lists.offsets)
                for chunk_indices, lists in zip(indices, word_lists)
            ]
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each word. A word in the vocabulary becomes one token, even if no merge sequence produces it."""
        vocab_ids = self._vocabulary.ids.take(
            pc.index_in(words, self._vocabulary.spellings)
        )
        is_token = vocab_ids.is_valid().to_numpy(False)
        is_long = byte_sizes(words) > self._stretch_bytes
        token_indices, short_indices, long_indices = map(
            np.flatnonzero, (is_token, ~is_token & ~is_long, ~is_token & is_long)
        )
        encoded = [
            pa.ListArray.from_arrays(
                np.arange(len(token_indices) + 1), vocab_ids.take(token_indices)
            ),
            self._contract(words.take(short_indices)),
            self._contract_in_stretches(words.take(long_indices).to_pylist()),
        ]
        return _concat_list_arrays(encoded).take(
            np.argsort(np.concatenate([token_indices, short_indices, long_indices]))
        )

    def _contract_in_stretches(self, words: list[bytes]) -> pa.ListArray:
        starts_by_word = [range(0, len(word), self._stretch_bytes) for word in words]
        segments = [
            word[start : start + self._stretch_bytes]
            for word, starts in zip(words, starts_by_word)
            for start in starts
        ]
        tokens = self._contract(pa.array(segments, pa.large_binary())).to_pylist()
        tokens_by_word = [
            tokens[first:end]
            for first, end in pairwise(accumulate(map(len, starts_by_word), initial=0))
        ]
        return pa.array(
            merge_segment_tokens(tokens_by_word, self._encode_again),
            pa.list_(pa.int32()),
        )

    def _encode_again(self, windows: list[BoundaryWindow]) -> list[Tokens]:
        decoded = self.decode(pa.array(windows, pa.list_(pa.int32())))
        return self._contract(decoded.cast(pa.large_binary())).to_pylist()

    def _contract(self, words: pa.Array) -> pa.ListArray:
        return _concat_list_arrays(
            [self._contract_at_once(words[chunk]) for chunk in _query_slices(words)]
        )

    def _contract_at_once(self, words: pa.Array) -> pa.ListArray:
        buffer = TextBuffer(words)
        word_indices = np.repeat(
            np.arange(len(buffer), dtype=np.int32), np.diff(buffer.bounds)
        )
        positions = (np.arange(len(word_indices)) - buffer.bounds[word_indices]).astype(
            np.int32
        )
        tokens = self._vocabulary.byte_tokens[buffer.data]
        next_tokens = np.roll(tokens, -1)
        next_tokens[buffer.bounds[1:] - 1] = -1
        columns = {
            "word": word_indices,
            "place": positions,
            "token": tokens,
            "successor": next_tokens,
        }
        merged = self._query(_MERGE_PAIRS_SQL, "word_bytes", columns)
        return pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(merged["word"])),
            merged["token"].combine_chunks(),
        )

    def _query(self, sql: str, table_name: str, columns: dict) -> pa.Table:
        self._database.register(table_name, pa.table(columns))
        return pa.table(self._database.sql(sql))


def _find_phrase_boundaries(buffer: TextBuffer) -> np.ndarray:
    """Return the offsets of text boundaries and of spaces known to follow a non-whitespace character.

    The split pattern never matches or looks ahead across these offsets, so identical phrases
    always split into the same words.
    """
    data = buffer.data
    is_non_whitespace = (data > 0x20) & (data < 0x80)
    # Multi-byte UTF-8 whitespace starts with C2, E1, E2 or E3.
    is_non_whitespace[1:] |= (data[:-1] > 0xC2) & (data[:-1] < 0xE0)
    is_non_whitespace[2:] |= (data[:-2] == 0xE0) | (data[:-2] > 0xE3)
    is_boundary = np.append((data == 0x20) & buffer.before(is_non_whitespace), True)
    is_boundary[buffer.bounds] = True
    return np.flatnonzero(is_boundary)


def _dictionary_encode(chunks: list[pa.Array]) -> tuple[pa.Array, list[np.ndarray]]:
    """Return a shared dictionary of distinct byte strings and each chunk's indices into it."""
    strings = pa.chunked_array(chunks, pa.large_binary())
    if not len(strings):
        return strings.combine_chunks(), [np.zeros(0, np.int32)] * len(chunks)
    encoded = strings.dictionary_encode().combine_chunks()
    return encoded.dictionary, np.split(
        encoded.indices.to_numpy(),
        sizes_to_offsets([len(chunk) for chunk in chunks])[1:-1],
    )


def _query_slices(strings: pa.Array) -> Iterator[slice]:
    return slices_by_size(byte_sizes(strings), _ROWS_PER_QUERY, _ROWS_PER_QUERY)


def _list_sizes(lists: pa.ListArray) -> np.ndarray:
    return pc.fill_null(pc.list_value_length(lists), 0).to_numpy()


def _concat_list_arrays(chunks: list[pa.ListArray]) -> pa.ListArray:
    return pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()


def _merge_lists_by_offsets(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)
