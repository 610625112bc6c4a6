"""Subword tokenisation and construction of fixed-length encoder inputs."""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelwright.storage import checkpoint


@dataclass(frozen=True)
class SubwordConfig:
    """A ``tokenizers`` vocabulary file and its special token IDs.

    The tokenizer must split on whitespace and discard it, as WordPiece and word-level BPE do.
    ``folder`` defaults to the environment variable ``TOKENIZER_DIR``. The file is broadcast, so executors
    need no local copy.
    """

    file_name: str = "word_bpe_49k.json"
    folder: str | None = None
    size: int = 49408
    start_id: int = 49406
    end_id: int = 49407
    pad_id: int = 0

    def ids(self, spark: SparkSession, text: Column) -> Column:
        """Encode ``text`` as subword IDs. Null is treated as empty, and special-token strings as ordinary text."""
        if not (self.folder or "TOKENIZER_DIR" in os.environ):
            raise ValueError(
                f"Name the folder that holds {self.file_name}, or set TOKENIZER_DIR to it"
            )
        path = Path(self.folder or os.environ["TOKENIZER_DIR"], self.file_name)
        tokenizer_json = spark.sparkContext.broadcast(path.read_text(encoding="utf-8"))

        @F.arrow_udf("array<int>")
        def subword_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            # Disable tokenizer parallelism by default, as Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = Tokenizer.from_str(tokenizer_json.value)
            tokenizer.encode_special_tokens = True
            for texts in batches:
                yield _encode_by_word(tokenizer, texts.fill_null(""))

        return subword_ids(text)


def build_encoder_inputs(
    df: DataFrame, ids_col: str, config: SubwordConfig, max_length: int
) -> DataFrame:
    """Replace ``ids_col`` with ``n_tokens``, ``truncated``, ``input_ids`` and ``attention_mask``.

    Each sequence is wrapped in start and end tokens, with its content truncated so the total fits
    ``max_length``. All sequences are padded to the length of the longest.
    """
    token_ids = F.coalesce(ids_col, F.array())
    sequence = F.concat(
        F.array(F.lit(config.start_id)),
        F.slice(token_ids, 1, max_length - 2),
        F.array(F.lit(config.end_id)),
    )
    unpadded_df = checkpoint(
        df.withColumns(
            {
                "n_tokens": F.size(sequence),
                "truncated": F.size(token_ids) > max_length - 2,
                "input_ids": sequence,
            }
        ).drop(ids_col)
    )
    n_padding = (unpadded_df.agg(F.max("n_tokens")).first()[0] or 0) - F.col("n_tokens")
    return unpadded_df.withColumns(
        {
            "input_ids": F.concat(
                "input_ids", F.array_repeat(F.lit(config.pad_id), n_padding)
            ),
            "attention_mask": F.concat(
                F.array_repeat(F.lit(1), "n_tokens"),
                F.array_repeat(F.lit(0), n_padding),
            ),
        }
    )


def _encode_by_word(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    """Tokenise each distinct word in a batch once, then concatenate the token IDs for each text."""
    words = pc.split_pattern(texts, " ")
    dict_encoded = words.flatten().dictionary_encode()
    encodings = tokenizer.encode_batch_fast(
        dict_encoded.dictionary.to_pylist(), add_special_tokens=False
    )
    ids_by_word = pa.array(
        [encoding.ids for encoding in encodings], pa.list_(pa.int32())
    ).take(dict_encoded.indices)
    return pa.ListArray.from_arrays(
        ids_by_word.offsets.take(words.offsets), ids_by_word.values
    )
