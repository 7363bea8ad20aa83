"""Check the backtracking encoder and the decoder against the SentencePiece library."""

import hashlib
import os
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from haulwatch.llm import corpus, tokenization
from haulwatch.llm.kernels.memo import MAX_KEY_LENGTH, MemoCache
from haulwatch.llm.kernels.pieces import Decoder, Encoder
from haulwatch.llm.reports import token_round_trip
from tests.llm.support import (
    TEXT_SCHEMA,
    preserves_colliding_columns,
    get_physical_plan,
    read_sample_table,
    with_colliding_columns,
)
from tests.support.tables import create_dataframe, collect_dicts, collect_sorted_tuples

EDGE_CASE_TEXT = st.text(" ▁\n\r\t.-=*abeilnrst01é中𝄞\0", max_size=60) | st.text(
    max_size=30
)


@pytest.fixture(scope="module")
def library():
    model_file = Path(os.environ["TOKENIZER_DIR"]) / corpus.TOKENIZER_MODEL_FILE
    return sentencepiece.SentencePieceProcessor(model_file=str(model_file))


@pytest.fixture(scope="module")
def vocabulary():
    return corpus.load_tokenizer_vocabulary()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


@pytest.fixture(scope="module")
def decoder(vocabulary):
    return Decoder(vocabulary)


@settings(max_examples=600, deadline=None)
@given(texts=st.lists(EDGE_CASE_TEXT, max_size=5))
def test_encode_matches_sentencepiece(library, encoder, texts):
    assert encoder.encode(texts).to_pylist() == list(map(library.encode, texts))


def test_encode_matches_sentencepiece_on_all_pieces_and_repeated_characters(
    library, vocabulary, encoder
):
    pieces = [piece for piece in vocabulary.pieces if piece]
    char_runs = [f"a{char * length}b" for char in " -=.a" for length in range(1, 70)]
    texts = [*pieces, *map(str.__add__, pieces, reversed(pieces)), *char_runs]
    assert encoder.encode(texts).to_pylist() == library.encode(texts)


@settings(max_examples=600, deadline=None)
@given(
    ids=st.lists(
        st.integers(0, 270) | st.integers(0, 31_999) | st.integers(0, 3), max_size=12
    )
)
def test_decode_matches_sentencepiece(library, decoder, ids):
    assert decoder.decode(np.array(ids, np.int32)) == library.decode(ids)


def test_word_cache_eviction_does_not_change_token_ids(library, encoder, monkeypatch):
    monkeypatch.setattr("haulwatch.llm.kernels.pieces.MAX_KNOWN_BYTES", 300)
    for i in range(40):
        texts = [f"the {i}th lorry  ", "", f"overtakes lorry no{i - 1}"]
        assert encoder.encode(texts).to_pylist() == library.encode(texts)


def test_cache_respects_capacity_and_max_key_length():
    cache = MemoCache(len, capacity=3)
    assert [cache["x" * length] for length in range(50)] == list(range(50))
    assert len(cache) <= 3 and max(cache.values()) <= MAX_KEY_LENGTH


def in_two_steps(documents, vocabulary):
    return tokenization.decode(tokenization.encode(documents, vocabulary), vocabulary)


@pytest.mark.parametrize("trip", [in_two_steps, tokenization.round_trip])
def test_edge_case_rows_round_trip_without_shuffle(
    as_if_large, library, vocabulary, trip
):
    rows = [
        (1, None),
        (2, ""),
        (None, " <s> 𝄞"),
        (3, "same"),
        (3, "same"),
        (4, "ab中" * 100_000),
    ]
    documents = with_colliding_columns(
        create_dataframe(as_if_large, TEXT_SCHEMA, rows), "token_ids", "decoded_text"
    )
    result_df = trip(documents, vocabulary)
    assert "Exchange" not in get_physical_plan(result_df)
    actual = collect_dicts(result_df)
    assert len(actual) == len(rows) and preserves_colliding_columns(actual)
    for row in actual:
        assert row["token_ids"] == library.encode(row["text"] or "")
        assert row["decoded_text"] == (row["text"] or "")
    assert trip(create_dataframe(as_if_large, TEXT_SCHEMA, []), vocabulary).isEmpty()


def test_invalid_utf8_is_encoded_as_replacement_character(spark, library, vocabulary):
    # Synthetic corrupt input: 0xFF is not valid UTF-8.
    documents = spark.sql("SELECT cast(X'61FF2062' AS string) AS text")
    token_ids = (
        tokenization.encode(documents, vocabulary).select("token_ids").first()[0]
    )
    assert token_ids == library.encode("a\N{REPLACEMENT CHARACTER} b")


def test_decode_skips_null_and_unknown_ids(spark, library, vocabulary):
    rows = [(None,), ([],), ([None, -1, 2**40, 32_000, *library.encode("fine")],)]
    decoded_df = tokenization.decode(
        create_dataframe(spark, "token_ids array<bigint>", rows), vocabulary
    )
    assert collect_sorted_tuples(decoded_df, "decoded_text") == [
        ("",),
        ("",),
        ("fine",),
    ]


def test_sample_report_hashes_match_sentencepiece(spark, sample_dir, library):
    def make_expected_row(document):
        ids = library.encode(document["text"])
        texts = (",".join(map(str, ids)), library.decode(ids))
        hashes = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        return document["doc_id"], len(ids), *hashes

    expected = sorted(
        map(make_expected_row, read_sample_table(sample_dir, "documents"))
    )
    assert collect_sorted_tuples(token_round_trip(spark, sample_dir)) == expected
