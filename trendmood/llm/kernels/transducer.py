"""Byte-pair encoding (BPE) as a finite-state transducer from bytes to token ids, plus decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, re-encoded on
its own, gives the same two tokens. A nondeterministic transducer can therefore guess token
boundaries and validate each token against the previous one. It is determinised lazily by the subset
construction: a state represents all live candidate tokenizations, and a token is emitted once they
all agree on it. The merge rules bound the lookahead this needs (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex

from trendmood.functions.shipping import register_pickle_by_value
from trendmood.llm.kernels.texts import code_points

register_pickle_by_value(__name__)

Tokens = tuple[int, ...]

_DECODE_BATCH_SIZE = 2048
_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()

# Hexadecimal code point ranges of the letters and numbers added after Unicode 16. tiktoken does not
# recognize them yet, so it splits them like other symbols.
_POST_UNICODE_16_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""


class PreTokenizer:
    """Splits text into the matches of a regex, using Unicode 16 character classes."""

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)
        self._is_newer = np.zeros(0x110000, bool)
        for bounds in (span.split("-") for span in _POST_UNICODE_16_RANGES.split()):
            self._is_newer[int(bounds[0], 16) : int(bounds[-1], 16) + 1] = True

    def __call__(self, text: str) -> list[str]:
        if text.isascii() or not self._is_newer.take(code_points(text)).any():
            return self._pattern.findall(text)
        masked = "".join("?" if self._is_newer[ord(char)] else char for char in text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]


class BoundedCache(dict):
    """Memoizes a function of a string or bytes key, clearing all entries when full to bound memory.

    A long key counts as several entries toward the capacity.
    """

    def __init__(self, compute: Callable, capacity: int):
        self._compute = compute
        self._capacity = capacity
        self._room = capacity

    def __missing__(self, key):
        if self._room <= 0:
            self.clear()
            self._room = self._capacity
        self._room -= 1 + len(key) // 32
        value = self[key] = self._compute(key)
        return value


class Transducer:
    """BPE encoder over `tokens`, which lists the bytes of each token id in rank order.

    A state is identified by the bytes read but not yet emitted, as they determine its candidates.
    """

    def __init__(self, tokens: Sequence[bytes], capacity: int = 300_000):
        self._tokens = tokens
        self._ranks = {token: rank for rank, token in enumerate(tokens) if token}
        self._prefixes = {
            token[: end + 1] for token in tokens for end in range(len(token))
        }
        self._bytes = [bytes([byte]) for byte in range(256)]
        self._arcs = BoundedCache(self._arc, capacity)
        self._endings = BoundedCache(self._ending, capacity)
        self._merged = BoundedCache(self._merge, capacity)

    def encode(self, piece: bytes) -> Sequence[int]:
        """Return the token ids of a piece.

        A piece in the vocabulary is encoded as that token, even if no merge sequence produces it.
        """
        if piece in self._ranks:
            return [self._ranks[piece]]
        transitions = self._arcs
        byte_table = self._bytes
        state = b""
        ids = []
        for byte in piece:
            emitted, state = transitions[state + byte_table[byte]]
            ids += emitted
        ids += self._endings[state]
        return ids

    def step(self, state: bytes, byte: int) -> tuple[Tokens, bytes]:
        """Consume one byte and return the emitted tokens and next state. The start state is empty."""
        return self._arcs[state + self._bytes[byte]]

    def close(self) -> None:
        """Free the caches, whose reference cycles with the transducer delay garbage collection."""
        del self._arcs, self._endings, self._merged

    def _arc(self, pending: bytes) -> tuple[Tokens, bytes]:
        """Compute a transition: the tokens that all candidates agree on, and the remaining bytes.

        Each candidate is the token sequence before one possible start of the incomplete token.
        """
        if pending in self._prefixes:
            return (), pending
        candidates = [
            self._endings[pending[:start]]
            for start in range(1, len(pending))
            if pending[start:] in self._prefixes
        ]
        common_prefix, n_bytes = [], 0
        for min_id, max_id in zip(min(candidates), max(candidates)):
            if min_id != max_id:
                break
            common_prefix.append(min_id)
            n_bytes += len(self._tokens[min_id])
        return tuple(common_prefix), pending[n_bytes:]

    def _ending(self, pending: bytes) -> Tokens:
        """Return a state's output at end of input: the one candidate whose last token is valid."""
        for start in range(len(pending)):
            last_id = self._ranks.get(pending[start:])
            if last_id is not None:
                prefix_ids = self._endings[pending[:start]]
                prev_token = self._tokens[prefix_ids[-1]] if prefix_ids else b""
                if self._merged[prev_token + pending[start:]] == (
                    *prefix_ids[-1:],
                    last_id,
                ):
                    return (*prefix_ids, last_id)
        return ()

    def _merge(self, pair_bytes: bytes) -> Tokens:
        """Apply BPE merges to the bytes of a token pair, lowest rank first and leftmost on ties."""
        parts = [self._bytes[byte] for byte in pair_bytes]
        no_merge = len(self._tokens)
        while len(parts) > 1:
            ranks = [
                self._ranks.get(left + right, no_merge)
                for left, right in pairwise(parts)
            ]
            min_rank = min(ranks)
            if min_rank == no_merge:
                break
            position = ranks.index(min_rank)
            parts[position : position + 2] = [self._tokens[min_rank]]
        return tuple(self._ranks[part] for part in parts)


class Utf8StreamDecoder:
    """Incremental UTF-8 decoder that buffers an incomplete trailing character between chunks.

    The output does not depend on chunk boundaries. Invalid sequences become U+FFFD.
    """

    def __init__(self):
        self._unfinished = b""

    def feed(self, chunk: bytes) -> str:
        data = self._unfinished + chunk
        # Every lead byte resets the state machine, so the last three bytes determine its state.
        n_buffered = n_expected = 0
        for byte in data[-3:]:
            if byte >= 0xC0:
                n_buffered = 1
                n_expected = 1 + (byte >= 0xE0) + (byte >= 0xF0)
            elif byte >= 0x80 and n_expected > 1:
                n_buffered = n_buffered + 1
                n_expected = n_expected - 1
            else:
                n_buffered = n_expected = 0
        end = len(data) - n_buffered
        self._unfinished = data[end:]
        return data[:end].decode(errors="replace")

    def finish(self) -> str:
        remaining, self._unfinished = self._unfinished, b""
        return remaining.decode(errors="replace")


class Decoder:
    """Decodes lists of token ids with `Utf8StreamDecoder`. Null and unknown ids become U+FFFD."""

    def __init__(self, tokens: Sequence[bytes]):
        self._unknown = len(tokens)
        self._table = pa.array(
            [token or _REPLACEMENT_BYTES for token in [*tokens, b""]], pa.binary()
        )

    def decode(self, id_lists: pa.Array) -> list[str]:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        pieces = self._table.take(
            np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
        )
        _, offsets, data = pieces.buffers()
        offsets, data = np.frombuffer(offsets, np.int32), data.to_pybytes()
        stream = Utf8StreamDecoder()
        texts = []
        position = 0
        for length in id_lists.value_lengths().fill_null(0).to_pylist():
            boundaries = [
                *offsets[position : position + length : _DECODE_BATCH_SIZE],
                offsets[position + length],
            ]
            parts = [
                stream.feed(data[start:end]) for start, end in pairwise(boundaries)
            ]
            texts.append("".join(parts) + stream.finish())
            position += length
        return texts
