"""Tests for BPE encoding against tiktoken and for encode/decode round trips."""

import base64
import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dwellmark.errors import InputError
from dwellmark.llm import bpe
from dwellmark.llm.jobs import token_round_trip
from dwellmark.llm.vocabulary import load_vocabulary
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import read_input_rows


def write_ranks(path, multibyte_tokens):
    tokens = [*[bytes([code]) for code in range(256)], *multibyte_tokens]
    path.write_bytes(
        b"".join(
            b"%s %d\n" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )
    return str(path)


@settings(max_examples=100, deadline=None)
@given(
    st.lists(
        st.binary(min_size=1)
        | (st.text("ab. =e", min_size=1) | st.text(min_size=1)).map(str.encode)
    )
)
def test_apply_merges_matches_tiktoken_per_word(vocabulary, tiktoken_encoding, words):
    assert bpe.apply_merges(words, vocabulary).to_pylist() == list(
        map(tiktoken_encoding._encode_single_piece, words)
    )


def test_overlapping_pairs_merge_left_to_right_within_words(tmp_path):
    small_vocabulary = load_vocabulary(
        write_ranks(tmp_path / "ranks", [b"aa", b"ab", b"aaaa", b"abab"])
    )
    encoded = bpe.apply_merges(
        [b"aaaaaaa", b"a", b"", b"b", b"aaab", b"ababab"], small_vocabulary
    )
    assert encoded.to_pylist() == [
        [258, 256, 97],
        [97],
        [],
        [98],
        [256, 257],
        [259, 257],
    ]


def test_load_vocabulary_rejects_tokens_unreachable_by_merges(tmp_path):
    with pytest.raises(InputError, match="xyz"):
        load_vocabulary(write_ranks(tmp_path / "ranks", [b"xyz"]))


def test_tokenize_matches_tiktoken_and_round_trips(
    spark, vocabulary, tiktoken_encoding, monkeypatch
):
    monkeypatch.setattr(bpe, "SLICE_BYTES", 3000)
    monkeypatch.setattr(bpe, "PIECE_WORDS", 200)
    edge_cases = [
        "<|endoftext|>",
        "it's  they'll\n\n 12345 ½",
        "한국어 日本語 Ελληνικά",
        " " * 5000 + "x",
        "=" * 999,
    ]
    rows = [
        *make_edge_case_documents(),
        *[
            (n, text, "a")
            for n, text in enumerate([*edge_cases, *map(prose, range(20))])
        ],
    ]
    df = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "text AS given", "0 AS decoded"
    )
    result = bpe.tokenize(df, vocabulary).collect()
    assert len(result) == len(rows)
    for row in result:
        assert row.token_ids == tiktoken_encoding.encode_ordinary(row.given or "")
        assert (row.n_tokens, row.decoded, row.size) == (
            len(row.token_ids),
            (row.given or "").encode(),
            "extra",
        )


def test_invalid_utf8_round_trips(spark, vocabulary):
    # Synthetic invalid UTF-8: an unexpected continuation byte, a truncated sequence and a byte that is never valid.
    malformed = [b"caf\xa9 au lait", b"cut \xe2\x82", b"\xff\xff word"]
    df = (
        spark.createDataFrame(zip(malformed), "raw binary")
        .selectExpr("string(raw) AS text")
        .coalesce(1)
    )
    assert [row.decoded for row in bpe.tokenize(df, vocabulary).collect()] == malformed


def test_unknown_ids_decode_to_null(spark, vocabulary):
    ids = spark.createDataFrame(
        zip([[64], None, [64, None], [-1], [len(vocabulary)], []]), "ids array<int>"
    )
    decoded = [
        row[0]
        for row in ids.coalesce(1).select(bpe.decode("ids", vocabulary)).collect()
    ]
    assert decoded == [b"a", None, None, None, None, b""]


def test_empty_input_returns_no_tokens(spark, vocabulary):
    assert bpe.tokenize(documents(spark, []), vocabulary).collect() == []


def test_token_round_trip_job_hashes_ids_and_text(spark, small_data, tiktoken_encoding):
    result = token_round_trip(spark, small_data)
    expected = set()
    for row in read_input_rows(small_data, "documents"):
        ids = tiktoken_encoding.encode_ordinary(row["text"])
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"])
        ]
        expected.add((row["doc_id"], len(ids), *digests))
    assert set(map(tuple, result.collect())) == expected
