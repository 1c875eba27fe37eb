"""Byte-level BPE tokenization from a ranks file, using SentencePiece as the backend.

Byte-level BPE and SentencePiece BPE both repeatedly merge the highest-priority adjacent pair, so a SentencePiece model
can be built directly from the vocabulary: each byte maps to one printable character, each token becomes a piece scored
by its negative rank, and normalization is disabled. Texts are encoded within their partitions, without a shuffle.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, make_valid_utf8
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from thumbscale.functions.columns import column
from thumbscale.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    list_array,
    get_offsets,
    iter_slices,
    struct_array,
)
from thumbscale.llm.frames import text_or_empty, with_struct_fields
from thumbscale.llm.symbols import Bytes

# GPT-2 pre-tokenization: contractions, words, numbers and punctuation with their leading space, and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANKS_FILE = "byte_bpe_50k.tiktoken"

# Map bytes to Latin letters starting at U+0100, none of which has a special meaning in SentencePiece.
_BYTE_TO_LETTER = {byte: 0x100 + byte for byte in range(256)}
_LETTER_TO_BYTE = {letter: byte for byte, letter in _BYTE_TO_LETTER.items()}

# Enum values from the SentencePiece model format: two piece types and a model type.
_NORMAL, _UNKNOWN, _BPE = 1, 2, 2

# All code points below U+0378 have been assigned in Unicode for decades.
_BEYOND_LATIN = re.compile(r"[^\x00-\u0377]+")

# Each task clears its cache of encoded pre-tokens once the estimated size exceeds this limit.
_MAX_CACHE_BYTES = 48 << 20
_CACHE_ENTRY_BYTES = 160


@dataclass(frozen=True)
class Vocabulary:
    """A serialized SentencePiece model, the rank of each piece, and the pre-tokenization pattern."""

    model: bytes
    ranks: np.ndarray
    pattern: str

    @classmethod
    def from_ranks(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tokens = sorted(ranks, key=ranks.get)
        pieces = [
            _encode_piece(_bytes_to_letters(token), -ranks[token], _NORMAL)
            for token in tokens
            if token
        ]
        trainer_spec = _encode_field(3, _BPE)
        # Fields 3 to 5 disable the dummy prefix, whitespace removal and whitespace escaping.
        normalizer_spec = (
            _encode_field(1, b"identity")
            + _encode_field(3, 0)
            + _encode_field(4, 0)
            + _encode_field(5, 0)
        )
        model = b"".join(
            [
                *pieces,
                _encode_piece("<unk>", 0, _UNKNOWN),
                _encode_field(2, trainer_spec),
                _encode_field(3, normalizer_spec),
            ]
        )
        return cls(
            model,
            np.array([ranks[token] for token in tokens if token], np.int32),
            pattern,
        )

    @classmethod
    def from_file(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Load a file with one Base64 token and rank per line. Defaults to ``RANKS_FILE`` in ``$TOKENIZER_DIR``."""
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], RANKS_FILE))
            .read_bytes()
            .splitlines()
        )
        entries = (line.split() for line in lines if line.strip())
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )


def _bytes_to_letters(raw: bytes) -> str:
    return raw.decode("latin-1").translate(_BYTE_TO_LETTER)


def _encode_piece(text: str, score: int, piece_type: int) -> bytes:
    return _encode_field(
        1,
        _encode_field(1, text.encode())
        + _encode_field(2, float(score))
        + _encode_field(3, piece_type),
    )


def _encode_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode one field in the Protocol Buffers wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


class Codec:
    """Per-task BPE encoder and decoder for a vocabulary."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._ranks = vocabulary.ranks
        self._quick_split = regex.compile(vocabulary.pattern).findall
        self._careful_split = Split(
            Regex(vocabulary.pattern), "removed", invert=True
        ).pre_tokenize_str
        self._processor = sentencepiece.SentencePieceProcessor(
            model_proto=vocabulary.model
        )
        pieces = self._processor.id_to_piece(list(range(len(self._ranks))))
        self._piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        tokens = [None] * (int(self._ranks[-1]) + 1)
        for rank, piece in zip(self._ranks.tolist(), pieces, strict=True):
            tokens[rank] = piece.translate(_LETTER_TO_BYTE).encode("latin-1")
        self._tokens = pa.array(tokens, pa.binary())
        self._memo: dict[str, bytes] = {}
        self._memo_bytes = 0

    def encode(self, texts: pa.Array) -> pa.Array:
        pre_tokens_by_text = [self._split(text) for text in texts.to_pylist()]
        self._learn(set().union(*pre_tokens_by_text))
        packed_ids = [
            b"".join(map(self._memo.__getitem__, pre_tokens))
            for pre_tokens in pre_tokens_by_text
        ]
        piece_ids = np.frombuffer(b"".join(packed_ids), "<i4")
        return list_array(
            self._ranks[piece_ids],
            lengths_to_offsets([len(ids) // 4 for ids in packed_ids]),
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        tokens = self._tokens.take(ids.flatten())
        if tokens.null_count:
            raise ValueError("a token id is null or not in the vocabulary")
        token_bytes = Bytes(tokens)
        offsets = get_offsets(ids)
        return binary_array(token_bytes.data, token_bytes.bounds[offsets - offsets[0]])

    def _split(self, text: str) -> list[str]:
        """Split text into pre-tokens.

        ``regex`` is faster, but it classifies as letters some characters that tokenizer libraries do not yet support.
        """
        if all(map(str.isprintable, _BEYOND_LATIN.findall(text))):
            return self._quick_split(text)
        return [pre_token for pre_token, _ in self._careful_split(text)]

    def _learn(self, pre_tokens: set[str]) -> None:
        if self._memo_bytes > _MAX_CACHE_BYTES:
            self._memo, self._memo_bytes = {}, 0
        uncached = list(pre_tokens.difference(self._memo))
        letter_strings = [
            _bytes_to_letters(pre_token.encode()) for pre_token in uncached
        ]
        encoded = self._processor.encode(letter_strings, num_threads=1)
        for pre_token, letters, merged_ids in zip(
            uncached, letter_strings, encoded, strict=True
        ):
            # A pre-token in the vocabulary encodes as a single token, even if no merge sequence produces it.
            piece_ids = (
                [self._piece_ids[letters]] if letters in self._piece_ids else merged_ids
            )
            self._memo[pre_token] = struct.pack(f"<{len(piece_ids)}i", *piece_ids)
            self._memo_bytes += _CACHE_ENTRY_BYTES + len(pre_token) + 4 * len(piece_ids)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Tokenize each text into ``token_ids``, replacing any existing column of that name. No special tokens are added.

    Null or empty text yields an empty array. Rows are encoded independently, so duplicate rows get identical ids.
    """

    def encode_batch(codec: Codec, texts: pa.Array) -> pa.Array:
        return struct_array(token_ids=codec.encode(texts))

    return _apply_codec(
        docs,
        vocabulary,
        encode_batch,
        make_valid_utf8(text_or_empty(text_col)),
        "token_ids array<int>",
    )


def decode(
    docs: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary ``decoded`` column.

    A null array is treated as empty. An out-of-vocabulary id raises an error.
    """

    def decode_batch(codec: Codec, ids: pa.Array) -> pa.Array:
        return struct_array(decoded=codec.decode(ids))

    ids = coalesce(column(ids_col).cast("array<int>"), array().cast("array<int>"))
    return _apply_codec(docs, vocabulary, decode_batch, ids, "decoded binary")


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one UDF to avoid sending the ids back to Python."""

    def round_trip_batch(codec: Codec, texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        return struct_array(token_ids=ids, decoded=codec.decode(ids))

    text = make_valid_utf8(text_or_empty(text_col))
    return _apply_codec(
        docs, vocabulary, round_trip_batch, text, "token_ids array<int>, decoded binary"
    )


def _apply_codec(
    docs: DataFrame,
    vocabulary: Vocabulary,
    batch_func: Callable[[Codec, pa.Array], pa.Array],
    input_col: Column,
    schema_ddl: str,
) -> DataFrame:
    # The broadcast takes about 25 bytes per vocabulary token, regardless of corpus size.
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        (vocabulary.model, vocabulary.ranks, vocabulary.pattern)
    )

    def byte_pair_codec(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = None
        for batch in batches:
            codec = codec or Codec(Vocabulary(*broadcast_vocab.value))
            yield from (
                batch_func(codec, batch[row_slice]) for row_slice in iter_slices(batch)
            )

    return with_struct_fields(docs, arrow_udf(byte_pair_codec, schema_ddl)(input_col))
