"""Tests that the BPE transducer matches tiktoken's token ids and that decoding round-trips."""

import hashlib
import random
import struct
import sys
import weakref
from itertools import product

import pytest
import regex
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    get_executed_plan,
    generate_text,
)
from tests.support import (
    assert_same_rows,
    make_df,
    collect_rows,
    get_sample_dir,
    read_table_rows,
)
from trendmood.llm.byte_bpe import (
    SPLIT_PATTERN,
    Vocabulary,
    decode_tokens,
    encode_texts,
)
from trendmood.llm.kernels.transducer import PreTokenizer, Transducer, Utf8StreamDecoder
from trendmood.llm.queries import bpe_round_trip

BYTE_TOKENS = [bytes([value]) for value in range(256)]
MERGED_TOKENS = [
    bytes(letters) for size in range(2, 6) for letters in product(b"ab", repeat=size)
]


def make_tiktoken_encoder(tokens):
    ranks = {token: rank for rank, token in enumerate(tokens)}
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("test", **options).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return make_tiktoken_encoder(vocabulary.tokens)


@given(
    st.lists(
        st.sampled_from(MERGED_TOKENS[:12]) | st.sampled_from(MERGED_TOKENS),
        unique=True,
        min_size=6,
    ),
    st.lists(st.text("ab", min_size=1, max_size=40), min_size=5),
)
def test_matches_tiktoken_for_arbitrary_merges(merges, pieces):
    transducer = Transducer(BYTE_TOKENS + merges, capacity=20)
    reference_encode = make_tiktoken_encoder(BYTE_TOKENS + merges)
    assert [transducer.encode(piece.encode()) for piece in pieces] == list(
        map(reference_encode, pieces)
    )


def test_matches_tiktoken_across_unicode_code_points(vocabulary, expected_ids):
    transducer = Transducer(vocabulary.tokens)
    chars = regex.findall(
        r"[^\p{Cn}\p{Cs}\p{Co}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    # Whether 's becomes a separate pre-token depends on the preceding character's Unicode class.
    text = "".join(f"{char}'s" for char in chars[:12_000] + chars[12_000::23])
    pieces = PreTokenizer(SPLIT_PATTERN)(text)
    assert [
        n for piece in pieces for n in transducer.encode(piece.encode())
    ] == expected_ids(text)


@pytest.mark.parametrize("unit", ["a", " ", "ha", "=", "天气", "internationalization"])
def test_lookahead_is_bounded_for_long_input(vocabulary, unit):
    transducer = Transducer(vocabulary.tokens)
    state = b""
    max_lookahead = 0
    for byte in (unit * 3000).encode():
        _, state = transducer.step(state, byte)
        max_lookahead = max(max_lookahead, len(state))
    assert max_lookahead <= 4 * max(map(len, vocabulary.tokens))


@given(
    st.lists(st.binary(max_size=3) | st.text(max_size=3).map(str.encode)),
    st.integers(1, 5),
)
def test_stream_decoding_is_independent_of_chunk_boundaries(fragments, chunk_size):
    data = b"".join(fragments)
    decoder = Utf8StreamDecoder()
    text = "".join(
        decoder.feed(data[start : start + chunk_size])
        for start in range(0, len(data), chunk_size)
    )
    assert text + decoder.finish() == data.decode(errors="replace")


def test_sample_corpus_round_trips_without_shuffle(spark, expected_ids):
    data_dir, expected = get_sample_dir("sf0.01"), []
    for doc_id, text, *_ in read_table_rows(data_dir, "documents"):
        ids = expected_ids(text)
        payloads = (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        digests = (hashlib.sha256(data).hexdigest() for data in payloads)
        expected.append((doc_id, len(ids), *digests))
    result = bpe_round_trip(spark, data_dir)
    assert get_executed_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(result)
    assert_same_rows(result, expected)


def test_round_trips_edge_case_rows(spark, vocabulary, expected_ids):
    texts = [
        None,
        "",
        "<|endoftext|>",
        "it's  \r\n\x1c\x85 x \0",
        "😀天é" * 3000,
        "a" * 20_000,
    ]
    rows = [
        *enumerate(texts),
        (None, generate_text(random.Random(0), 100_000)),
        (7, "same"),
        (7, "same"),
    ]
    result = decode_tokens(encode_texts(documents(spark, rows), vocabulary), vocabulary)
    assert result.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "token_ids",
        "n_tokens",
        "decoded",
    ]
    expected = [(doc_id, expected_ids(text or ""), text or "") for doc_id, text in rows]
    assert_same_rows(result.select("doc_id", "token_ids", "decoded"), expected)
    assert encode_texts(documents(spark, []), vocabulary).isEmpty()


def test_decode_handles_null_and_invalid_token_ids(spark, vocabulary):
    a_id = vocabulary.tokens.index(b"a")
    lead_byte_id = vocabulary.tokens.index(b"\xe5")
    id_lists = [None, [], [a_id, None, -1, 10**9], [lead_byte_id], [a_id]]
    decoded_df = decode_tokens(
        make_df(spark, list(zip(id_lists)), "token_ids array<int>"), vocabulary
    )
    assert collect_rows(decoded_df) == list(
        zip(id_lists, ["", "", "a" + "�" * 3, "�", "a"])
    )


def test_rejects_vocabulary_with_missing_byte_tokens(tmp_path):
    (tmp_path / "small").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="lacks a token"):
        Vocabulary.read("small", str(tmp_path))


def test_closed_transducer_is_freed_without_garbage_collection():
    transducer = Transducer(BYTE_TOKENS + MERGED_TOKENS)
    assert transducer.encode(b"abbabaabab")
    transducer.close()
    transducer_ref = weakref.ref(transducer)
    del transducer
    assert transducer_ref() is None
