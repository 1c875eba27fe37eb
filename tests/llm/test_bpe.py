import base64
import os
import random
import unicodedata
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    frame,
    generate_text,
)
from thumbscale.llm.bpe import (
    RANKS_FILE,
    SPLIT_PATTERN,
    Codec,
    Vocabulary,
    decode,
    encode,
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file()


@pytest.fixture(scope="module")
def codec(vocabulary):
    return Codec(vocabulary)


@pytest.fixture(scope="module")
def expected_ids():
    lines = Path(os.environ["TOKENIZER_DIR"], RANKS_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(max_examples=300, deadline=None, database=None)
@given(st.text() | st.text("aes'tT 1.\n\r\t\x1c\x85\xa0é▁"))
def test_encoding_matches_tiktoken_and_round_trips(codec, expected_ids, text):
    ids = codec.encode(pa.array([text]))
    assert ids.to_pylist() == [expected_ids(text)]
    assert codec.decode(ids).to_pylist() == [text.encode()]


def test_pre_tokenization_matches_tiktoken_across_unicode(codec, expected_ids):
    characters = [
        chr(code_point)
        for code_point in range(0x34000)
        if unicodedata.category(chr(code_point)) != "Cs"
    ]
    texts = [
        "'s".join(characters[start : start + 64]) + "'s"
        for start in range(0, len(characters), 64)
    ]
    actual_ids = codec.encode(pa.array(texts)).to_pylist()
    assert [
        ascii(text[0])
        for text, ids in zip(texts, actual_ids, strict=True)
        if ids != expected_ids(text)
    ] == []


def test_encodes_and_decodes_dataframes(spark, vocabulary, expected_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|> <unk> <s>",
        "x" * 70_000,
        " " * 5000 + "a",
        generate_text(random.Random(6), 30_000),
    ]
    rows = collect_sorted_by_id(
        decode(encode(frame(spark, texts), vocabulary), vocabulary)
    )
    assert [row.token_ids for row in rows] == [
        expected_ids(text or "") for text in texts
    ]
    assert [row.decoded for row in rows] == [(text or "").encode() for text in texts]


def test_token_unreachable_by_merges_only_matches_whole_pre_token():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"abc": 300}
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    actual_ids = (
        Codec(Vocabulary.from_ranks(ranks)).encode(pa.array(["abc.abcd"])).to_pylist()
    )
    assert actual_ids == [encoding.encode_ordinary("abc.abcd")] == [[300, *b".abcd"]]


def test_rejects_unknown_ids_and_incomplete_vocabularies(codec):
    with pytest.raises((IndexError, ValueError)):
        codec.decode(pa.array([[10**6]], pa.list_(pa.int32())))
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary.from_ranks({b"a": 0})
