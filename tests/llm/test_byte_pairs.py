import random

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelwright.llm.byte_pairs import BpeCodec, Vocabulary, decode, encode
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    collect_in_input_order,
    make_edge_case_documents,
    words,
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read()


@pytest.fixture(scope="module")
def codec(vocabulary):
    return BpeCodec(vocabulary)


@pytest.fixture(scope="module")
def library():
    return brute_force.make_reference_tokenizer()


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, vocabulary, library):
    docs = [
        (1, "It's <|endoftext|>  we'll   see\n\n 12,345 "),
        *make_edge_case_documents(),
    ]
    encoded_df = encode(
        make_documents_df(spark, docs).withColumn("token_ids", F.lit("old")), vocabulary
    )
    expected = [
        (library.encode_ordinary(text or ""), (text or "").encode()) for _, text in docs
    ]
    assert (
        collect_in_input_order(decode(encoded_df, vocabulary), "token_ids", "decoded")
        == expected
    )


def test_unknown_ids_decode_to_null(spark, vocabulary, library):
    id_lists = [library.encode_ordinary("ok"), [], None, [None], [5, 10**6], [-1]]
    decoded_df = decode(
        spark.createDataFrame(
            list(enumerate(id_lists)), "turn int, token_ids array<int>"
        ),
        vocabulary,
    )
    assert [row.decoded for row in decoded_df.orderBy("turn").collect()] == [
        b"ok",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_handles_empty_input(spark, vocabulary):
    assert (
        encode(make_documents_df(spark, []), vocabulary, round_trip=True).collect()
        == []
    )


def test_missing_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        Vocabulary.read()


text_strategy = st.text(" \n\t\x1c\x85\xa0 　'slrevt.,0²aAéßя北ก🎬\0́", max_size=30)


@settings(deadline=None, database=None, max_examples=30)
@given(st.lists(text_strategy | st.none(), min_size=1, max_size=30))
@example([None, ""])
@example(["".join(words(1, 256)), " " * 3000 + "x", "".join(words(2, 99))[:256]])
def test_arbitrary_text_matches_tiktoken_and_round_trips(codec, library, batch):
    ids = pa.concat_arrays(codec.encode(pa.array(batch, pa.string())))
    assert ids.to_pylist() == [library.encode_ordinary(text or "") for text in batch]
    assert codec.decode(ids).to_pylist() == [(text or "").encode() for text in batch]


@pytest.mark.parametrize("stretch_bytes", [1, 3, 7, 64, 1000])
def test_encoding_is_independent_of_chunk_size(vocabulary, library, stretch_bytes):
    rng = random.Random(0)
    alphabets = ["ab", "the", "-=.", "01", "абв", " \n", "北京市"]
    batch = [
        "".join(rng.choices(alphabet, k=rng.randrange(200)))
        for alphabet in alphabets * 20
    ]
    # In these texts, token boundaries depend on the very start of the repeated run.
    batch += [
        "b" + "a" * 701,
        "!" + "-" * 503,
        "x" + "ha" * 300,
        "".join("aeo"[i % 3] * i for i in range(40)),
    ]
    ids = pa.concat_arrays(BpeCodec(vocabulary, stretch_bytes).encode(pa.array(batch)))
    assert ids.to_pylist() == [library.encode_ordinary(text) for text in batch]


def test_merge_at_word_end_can_change_all_preceding_tokens():
    word = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXY"
    reversed_pairs = [
        word[start : start + 2].encode() for start in reversed(range(len(word) - 1))
    ]
    token_bytes = [*(bytes([byte]) for byte in range(256)), *reversed_pairs]
    codec = BpeCodec(
        Vocabulary({token: rank for rank, token in enumerate(token_bytes)}),
        stretch_bytes=10,
    )
    [ids] = pa.concat_arrays(codec.encode(pa.array([word]))).to_pylist()
    assert [token_bytes[token_id] for token_id in ids] == [
        b"a",
        *reversed_pairs[::2][::-1],
    ]
