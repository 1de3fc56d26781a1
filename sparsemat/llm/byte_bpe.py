"""Byte-level BPE: texts to packed token ids and back.

Token ids are stored as little-endian unsigned 32-bit integers in one binary
value, the form training jobs map into memory. Each pre-token is merged once per
worker and then taken from a bounded cache. Token ends are kept as byte offsets,
so any range of tokens can be decoded and traced to its place in the text.
"""

from __future__ import annotations

import base64
import os
from itertools import islice
from struct import pack

import numpy as np
import tiktoken
from pyspark.sql import DataFrame

from sparsemat.llm.pretokens import split_pretokens
from sparsemat.llm.texts import TextFunction, annotate

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
CACHE_SIZE = 400_000
LONGEST_CACHED = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one line per token, its bytes in base64 and its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


class Codec:
    """Encodes and decodes with the ranks of one vocabulary; ids without a token don't decode."""

    def __init__(self, ranks: dict[bytes, int]):
        merger = tiktoken.Encoding("ranks", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self._merge = merger._core_bpe.encode_single_piece
        self._cache: dict[str, bytes] = {}
        self._tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self._tokens[rank] = token
        self._sizes = np.array([len(t) for t in self._tokens], dtype=np.int64)

    def _encode_piece(self, piece: str) -> bytes:
        packed = pack("<%dI" % len(ids := self._merge(piece.encode())), *ids)
        if len(piece) <= LONGEST_CACHED:
            if len(self._cache) >= CACHE_SIZE:
                self._cache.clear()
            self._cache[piece] = packed
        return packed

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        joined, starts, ends, counts = split_pretokens(texts)
        known, packed = self._cache, []
        pieces = (joined[a:b] for a, b in zip(starts.tolist(), ends.tolist()))
        for count in counts.tolist():
            packed.append(b"".join([known.get(p) or self._encode_piece(p) for p in islice(pieces, count)]))
        return packed

    def token_ends(self, packed: bytes) -> np.ndarray:
        """Where each token ends in the UTF-8 text."""
        return np.cumsum(self._sizes[np.frombuffer(packed, dtype="<u4")])

    def decode(self, packed: bytes, first: int = 0, last: int | None = None) -> bytes:
        """Bytes of the tokens from ``first`` up to ``last`` (exclusive; all by default)."""
        ids = np.frombuffer(packed, dtype="<u4")[first:last].tolist()
        tokens = self._tokens
        return b"".join([tokens[i] for i in ids])


def rank_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode_documents(
    docs: DataFrame, path: str | None = None, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add ``token_ids`` (packed ids) and ``decoded`` (the bytes they decode to).

    ``path`` is a rank file, by default the one in the folder TOKENIZER_DIR.
    Strings of special tokens are ordinary text. NULL reads as empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(path or rank_path()))

    def start() -> TextFunction:
        codec = Codec(shared.value)

        def encode(texts: list[bytes | None]) -> dict[str, list]:
            packed = codec.encode([(t or b"").decode() for t in texts])
            return {"token_ids": packed, "decoded": [codec.decode(p) for p in packed]}

        return encode

    return annotate(docs, text, "token_ids binary, decoded binary", start, keep)
