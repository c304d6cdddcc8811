"""Byte-level BPE tokenization: encode texts to token ids and decode them back."""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmood.llm.kernels.texts import to_list_array, to_python_strings
from trendmood.llm.kernels.transducer import (
    Decoder,
    BoundedCache,
    PreTokenizer,
    Transducer,
)
from trendmood.llm.rows import unpack_records
from trendmood.session import limit_arrow_batch_size

# Pre-tokenization regex. Splits text into pieces that are encoded independently: contractions,
# words, numbers, runs of other symbols, and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

_MAX_TOKENS = 2**20
_PIECE_CACHE_SIZE = 340_000


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by id, empty for unused ids. Lower ids have higher merge priority."""

    tokens: list[bytes]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(
        cls,
        name: str = MULTILINGUAL_RANKS,
        folder: str | None = None,
        pattern: str = SPLIT_PATTERN,
    ) -> Vocabulary:
        """Load a file with one Base64 token and its rank per line.

        `folder` defaults to `$TOKENIZER_DIR`. Only the driver needs the file. The vocabulary is
        broadcast, so it is limited to 2**20 ids.
        """
        lines = (
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
        )
        fields = (line.split() for line in lines if line.strip())
        by_rank = {int(rank): base64.b64decode(token) for token, rank in fields}
        if len({token for token in by_rank.values() if len(token) == 1}) < 256:
            raise ValueError(f"{name} lacks a token for some byte")
        if max(by_rank) >= _MAX_TOKENS:
            raise ValueError(f"{name} has more than {_MAX_TOKENS} ids")
        return cls(
            [by_rank.get(rank, b"") for rank in range(max(by_rank) + 1)], pattern
        )


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the full `text` column, adding or replacing `token_ids` and `n_tokens`.

    No special tokens are used. Null and empty texts produce no tokens. Rows are encoded
    independently, without a shuffle, so ids, duplicate rows and other columns have no effect.
    """
    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each reference.
    encode = _make_encoder(
        _broadcast_tokens(docs, vocabulary), vocabulary.pattern
    ).asNondeterministic()
    encoded = docs.withColumn("token_ids", encode("text"))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


def decode_tokens(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` to text, adding or replacing `decoded`.

    Ids are decoded in chunks, and a character may span token and chunk boundaries. Invalid UTF-8,
    null ids and unknown ids decode to U+FFFD. A null or empty list decodes to an empty string.
    """
    tokens = _broadcast_tokens(encoded, vocabulary)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(tokens.value)
        for id_lists in batches:
            yield pa.array(decoder.decode(id_lists), pa.string())

    return encoded.withColumn("decoded", decode("token_ids"))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode each `text`, to validate a vocabulary on a corpus or compare two runs.

    Adds or replaces `n_tokens`, `decoded` and `ids_sha256`, the digest of the ids as little-endian
    32-bit integers. Edge cases are handled as in `encode_texts`. The token ids never leave the
    Python worker.
    """
    tokens = _broadcast_tokens(docs, vocabulary)

    @F.arrow_udf("n_tokens bigint, ids_sha256 string, decoded string")
    def summarize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(tokens.value)
        for id_lists in batches:
            packed = (ids.values.to_numpy().astype("<u4") for ids in id_lists)
            fields = {
                "n_tokens": id_lists.value_lengths().cast(pa.int64()),
                "ids_sha256": pa.array(
                    [sha256(ids).hexdigest() for ids in packed], pa.string()
                ),
                "decoded": pa.array(decoder.decode(id_lists), pa.string()),
            }
            yield pa.StructArray.from_arrays(fields.values(), names=list(fields))

    summary = summarize.asNondeterministic()(
        _make_encoder(tokens, vocabulary.pattern)("text")
    )
    rows = docs.select(F.struct("*").alias("record"), summary.alias("checked"))
    return unpack_records(
        rows, **{name: F.col("checked")[name] for name in summarize.returnType.names}
    )


def _broadcast_tokens(df: DataFrame, vocabulary: Vocabulary) -> Broadcast:
    limit_arrow_batch_size(df.sparkSession)
    return df.sparkSession.sparkContext.broadcast(vocabulary.tokens)


def _make_encoder(tokens: Broadcast, pattern: str):
    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Python workers are reused, and Arrow's pool retains memory allocated by earlier tasks.
        pa.default_memory_pool().release_unused()
        transducer = Transducer(tokens.value)
        split = PreTokenizer(pattern)
        cache = BoundedCache(
            lambda p: array("i", transducer.encode(p.encode())).tobytes(),
            _PIECE_CACHE_SIZE,
        )
        with closing(transducer):
            for texts in batches:
                rows = [
                    b"".join(map(cache.__getitem__, split(text)))
                    for text in to_python_strings(texts)
                ]
                ids = np.frombuffer(b"".join(rows), np.int32)
                yield to_list_array([len(row) // ids.itemsize for row in rows], ids)

    return encode
