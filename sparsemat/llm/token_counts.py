"""Counting tokens without encoding most of the text.

Two tiers give the number of tokens of a pre-token: a compact table of the
strings that the vocabulary itself lists as frequent, broadcast to every task,
and a bounded cache in each worker for everything else. Only a miss of both is
merged. Nothing but the texts' own rows leaves a task, so no word is shuffled.
"""

from __future__ import annotations

import json
import os
import re
from itertools import islice

import tiktoken
from pyspark.sql import DataFrame

from sparsemat.llm.pretokens import split_pretokens
from sparsemat.llm.texts import TextFunction, annotate

TOKENIZER_FILE = "byte_bpe_50k.json"
CACHE_SIZE = 400_000
LONGEST_CACHED = 64


def byte_letters() -> dict[str, int]:
    """The printable stand-in for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def read_tokenizer(path: str) -> tuple[dict[bytes, int], list[str]]:
    """Ranks by token bytes, and the special strings, of a byte-level BPE tokenizer file.

    Its ids must follow the order of its merges; other kinds of tokenizer raise an error.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    splitter = content["pre_tokenizer"] or {}
    if content["model"]["type"] != "BPE" or splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space"):
        raise ValueError(f"{path} is not a byte-level BPE tokenizer without prefix blanks")
    letters = byte_letters()
    special = [token["content"] for token in content["added_tokens"]]
    vocabulary = content["model"]["vocab"]
    return {bytes(letters[c] for c in t): rank for t, rank in vocabulary.items() if t not in special}, special


class TokenCounter:
    """Counts tokens of texts; ``frequent`` maps pre-tokens to their number of tokens."""

    def __init__(self, ranks: dict[bytes, int], special: list[str], frequent: dict[str, int]):
        merger = tiktoken.Encoding("ranks", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self._merge = merger._core_bpe.encode_single_piece
        self._special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None
        self._frequent = frequent
        self._cache: dict[str, int] = {}

    def _count_piece(self, piece: str) -> int:
        known = self._cache.get(piece)
        if known is None:
            known = len(self._merge(piece.encode()))
            if len(piece) <= LONGEST_CACHED:
                if len(self._cache) >= CACHE_SIZE:
                    self._cache.clear()
                self._cache[piece] = known
        return known

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; a special string counts as one token and splits the text around it."""
        parts, owners, totals = [], [], [0] * len(texts)
        for k, text in enumerate(texts):
            own = self._special.split(text) if self._special else [text]
            totals[k] = len(own) - 1
            parts += own
            owners += [k] * len(own)
        joined, starts, ends, counts = split_pretokens(parts)
        frequent, count_piece = self._frequent.get, self._count_piece
        pieces = (joined[a:b] for a, b in zip(starts.tolist(), ends.tolist()))
        for k, count in zip(owners, counts.tolist()):
            totals[k] += sum([frequent(p) or count_piece(p) for p in islice(pieces, count)])
        return totals


def frequent_lengths(ranks: dict[bytes, int]) -> dict[str, int]:
    """The vocabulary's own strings that are one token; what made them tokens is being frequent."""
    merger = tiktoken.Encoding("ranks", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
    whole = {}
    for token in ranks:
        try:
            piece = token.decode()
        except UnicodeDecodeError:
            continue
        whole[piece] = len(merger._core_bpe.encode_single_piece(token))
    return whole


def count_tokens(
    docs: DataFrame, path: str | None = None, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text; NULL reads as empty text.

    ``path`` is a tokenizer file, by default the one in the folder TOKENIZER_DIR.
    """
    ranks, special = read_tokenizer(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    shared = docs.sparkSession.sparkContext.broadcast((ranks, special, frequent_lengths(ranks)))

    def start() -> TextFunction:
        counter = TokenCounter(*shared.value)

        def count(texts: list[bytes | None]) -> dict[str, list]:
            return {
                "n_bytes": [len(t or b"") for t in texts],
                "n_tokens": counter.count([(t or b"").decode() for t in texts]),
            }

        return count

    return annotate(docs, text, "n_bytes long, n_tokens long", start, keep)
