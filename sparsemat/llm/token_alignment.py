"""Aligning two tokenizers: which tokens of one cover which tokens of the other.

Both tokenizers say where their tokens lie in the text: one in characters, the
other in bytes. Those places cut the text coarsely. They can't part tokens that
share a character (accents, other scripts, emoji, single bytes), so there the
bytes that the tokens stand for set the cuts.

No token of either tokenizer reaches from a word across the white space after
it, so texts are aligned word by word, each word once while it is remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sparsemat.llm.texts import TextFunction, annotate, written
from sparsemat.llm.token_counts import byte_letters

BYTE_LEVEL_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
SPACE_PIECE = "▁"
CACHED_WORDS = 250_000
LONGEST_CACHED = 100
JOINED_WORDS = 2000
FIRST_WORD = " ."  # stands before words that don't start with the blank that both tokenizers expect
# Links of the documents whose pair counts are looked up together.
BLOCK_LINKS = 1 << 22

# Packed counts, the groups' ids as text, and linked pairs (first id * 2^32 + second id).
Aligned = tuple[int, str, bytes]
# Counts of both tokenizers' tokens and of groups share one number, so that a text's words are added up in one pass.
COUNT_BITS = 40
BROKEN: Aligned = (1 << 3 * COUNT_BITS, "", b"")


def byte_places(text: str) -> np.ndarray:
    """The byte offset of every character of a text, and its end."""
    codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    sizes = 1 + (codes >= 0x80).astype(np.int64) + (codes >= 0x800) + (codes >= 0x10000)
    return np.concatenate(([0], np.cumsum(sizes)))


class Aligner:
    """Aligns a byte-level tokenizer with a sentencepiece model, both over a blank and the text."""

    def __init__(self, byte_level: str, pieces: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
        self._first = Tokenizer.from_str(byte_level)
        self._first.encode_special_tokens = True
        self._second = SentencePieceProcessor(model_proto=pieces)
        letters = byte_letters()
        first = {
            k: bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
            for token, k in self._first.get_vocab().items()
        }
        names = [self._second.id_to_piece(k) for k in range(len(self._second))]
        if any(re.search(f"[^{SPACE_PIECE}]{SPACE_PIECE}", name) for name in names):
            raise ValueError("the sentencepiece model has pieces that go on after a blank")
        self._bytes = (
            np.array([first.get(k, b"") for k in range(max(first) + 1)], dtype=object),
            np.array(
                [
                    bytes([int(name[3:-1], 16)]) if self._second.is_byte(k) else name.replace(SPACE_PIECE, " ").encode()
                    for k, name in enumerate(names)
                ],
                dtype=object,
            ),
        )
        self._sizes = tuple(np.array([len(t) for t in table]) for table in self._bytes)
        # Ids as text with what follows them inside and at the end of a group.
        self._texts = tuple(
            np.array([[f"{k}," for k in range(len(table))], [f"{k}{end}" for k in range(len(table))]], dtype=object)
            for table, end in zip(self._bytes, "|;")
        )
        # White space that pieces hold, and separators that only one tokenizer takes for white space, don't end a word.
        inside = {c for name in names for c in name if c.isspace()} | set("\x1c\x1d\x1e\x1f")
        inside = "".join(map(re.escape, sorted(inside)))
        self._words = re.compile(rf"\s*+\S++(?:[{inside}]\s*+\S*+)*+|\s++").findall
        self._known: dict[str, Aligned] = {}

    def _first_tokens(self, text: str, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and byte ends of the byte-level tokens."""
        found = self._first.encode(text, add_special_tokens=False)
        ids = np.array(found.ids, dtype=np.int64)
        places = np.fromiter(chain.from_iterable(found.offsets), np.int64, 2 * len(ids)).reshape(-1, 2)
        inside = np.append(places[1:, 0] < places[:-1, 1], False)  # the next token starts in the same character
        return ids, self._refined(at[places[:, 1]], inside, self._sizes[0][ids])

    def _second_tokens(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids and byte ends of the pieces; the model puts the blank before the text itself, but for an empty one."""
        if text == " ":
            return np.array([self._second.piece_to_id(SPACE_PIECE)]), np.array([1])
        found = self._second.encode(text[1:], return_type="proto").pieces
        ids, starts, ends = np.array([(p.id, p.begin, p.end) for p in found], dtype=np.int64).reshape(-1, 3).T
        return ids, self._refined(ends + 1, starts == ends, self._sizes[1][ids])

    @staticmethod
    def _refined(ends: np.ndarray, inside: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Ends of tokens, where those inside a character lie as many bytes after the last certain end as tokens have."""
        total = np.cumsum(sizes)
        certain = np.maximum.accumulate(np.where(inside, -1, np.arange(len(ends))))
        before = np.where(certain < 0, 0, ends[certain] - total[certain])
        return np.where(inside, before + total, ends)

    def _align_words(self, words: list[str]) -> bool:
        """Learn words that follow each other like in a text; False if the tokens don't give back their bytes."""
        text = "".join(words)
        at = byte_places(text)
        (a, a_ends), (b, b_ends) = self._first_tokens(text, at), self._second_tokens(text)
        if not b"".join(self._bytes[0][a]) == b"".join(self._bytes[1][b]) == text.encode():
            return False
        cuts = np.sort(np.concatenate((a_ends, b_ends)), kind="stable")
        cuts = cuts[np.append(True, cuts[1:] != cuts[:-1])]  # between two cuts lies what one token shares with one other
        links = (a[np.searchsorted(a_ends, cuts)] << 32 | b[np.searchsorted(b_ends, cuts)]).tobytes()
        common = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_counts, b_counts = (np.searchsorted(ends, common, side="right") for ends in (a_ends, b_ends))
        a_group, b_group = np.searchsorted(common, a_ends), np.searchsorted(common, b_ends)
        parts = np.empty(len(a) + len(b), dtype=object)  # every group's ids of both tokenizers, in order
        parts[np.arange(len(a)) + np.append(0, b_counts)[a_group]] = self._texts[0][(common[a_group] == a_ends) * 1, a]
        parts[np.arange(len(b)) + a_counts[b_group]] = self._texts[1][(common[b_group] == b_ends) * 1, b]
        ends = at[np.cumsum([len(w) for w in words])]
        bounds = [[0, *np.searchsorted(e, ends, side="right").tolist()] for e in (a_ends, b_ends, common, cuts)]
        for word, a0, a1, b0, b1, g0, g1, c0, c1 in zip(words, *(x for cut in bounds for x in (cut, cut[1:]))):
            counts = a1 - a0 | b1 - b0 << COUNT_BITS | g1 - g0 << 2 * COUNT_BITS
            self._known[word] = (counts, "".join(parts[a0 + b0 : a1 + b1]), links[8 * c0 : 8 * c1])
        return True

    def _learn(self, words: list[str]) -> None:
        """Align new words, many at a time but for those that would run into the next word's white space."""
        joined = [w for w in words if not w[-1].isspace()]
        batches = [joined[k : k + JOINED_WORDS] for k in range(0, len(joined), JOINED_WORDS)]
        if not all([self._align_words([FIRST_WORD, *some]) for some in batches]):
            words = [w for w in words if w not in self._known]
        else:
            words = [w for w in words if w[-1].isspace()]
        for word in words:
            if not self._align_words([word] if word[0] == " " else [FIRST_WORD, word]):
                self._known[word] = BROKEN

    def align(self, texts: list[str]) -> list[tuple[int, int, int, str, bytes]]:
        """Tokens of each tokenizer, groups, their ids, and links of each text.

        All are empty where the tokens' bytes don't add up to a blank and the text.
        """
        words = [self._words(" " + text) if text else [] for text in texts]
        fresh = list(set(chain.from_iterable(words)) - self._known.keys())
        self._learn(fresh)
        aligned, mask = [], (1 << COUNT_BITS) - 1
        for own in words:
            counts, groups, links = zip(*map(self._known.__getitem__, own)) if own else ((), (), ())
            total = sum(counts)
            if total >= BROKEN[0]:
                total, groups, links = 0, (), ()
            numbers = total & mask, total >> COUNT_BITS & mask, total >> 2 * COUNT_BITS
            aligned.append((*numbers, "".join(groups)[:-1], b"".join(links)))
        # Frequent words are among the first; once there is no room, the others are learnt again when they return.
        full = len(self._known) > CACHED_WORDS
        for word in fresh:
            if full or len(word) > LONGEST_CACHED:
                del self._known[word]
        return aligned


def _packed_links(links: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Distinct pairs with their numbers of links; small because sorted pairs differ little."""
    pairs, times = np.unique(links, return_counts=True)
    return compressor.compress(np.diff(pairs, prepend=0).tobytes() + times.astype(np.int32).tobytes())


def _unpacked_links(packed: bytes, decompressor: zstandard.ZstdDecompressor) -> tuple[np.ndarray, np.ndarray]:
    plain = decompressor.decompress(packed)
    cut = len(plain) // 12 * 8
    return np.cumsum(np.frombuffer(plain[:cut], np.int64)), np.frombuffer(plain[cut:], np.int32)


def align_documents(
    docs: DataFrame,
    byte_level_file: str | None = None,
    piece_file: str | None = None,
    text: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Add both tokenizers' token counts, their common groups and their links to every document.

    ``n_a`` and ``n_b`` count tokens of the byte-level and the sentencepiece
    tokenizer. ``groups`` lists the shortest runs of tokens that both end at the same
    byte, as ``a1,a2|b1;a3|b2,b3``; ``n_groups`` counts them. ``n_links`` counts
    pairs of tokens that overlap. ``links`` (packed) and ``block`` serve
    ``add_pair_counts``. NULL and empty texts, and those that the sentencepiece
    model can't give back, have no tokens. Files are by default those in the folder TOKENIZER_DIR.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_level_file or os.path.join(folder, BYTE_LEVEL_FILE), encoding="utf-8") as file:
        byte_level = file.read()
    with open(piece_file or os.path.join(folder, PIECE_FILE), "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast((byte_level, file.read()))

    def start() -> TextFunction:
        aligner, compressor = Aligner(*shared.value), zstandard.ZstdCompressor(level=1)
        first, held = TaskContext.get().partitionId() << 32, 0

        def align(texts: list[bytes | None]) -> dict[str, list]:
            nonlocal held
            found = aligner.align([(t or b"").decode() for t in texts])
            links = [np.frombuffer(f[4], np.int64) for f in found]
            blocks = []
            for own in links:
                blocks.append(first + held // BLOCK_LINKS)
                held += len(own)
            n_a, n_b, n_groups, groups, _ = zip(*found)
            return {
                "n_a": n_a,
                "n_b": n_b,
                "n_groups": n_groups,
                "n_links": [len(own) for own in links],
                "groups": groups,
                "links": [_packed_links(own, compressor) for own in links],
                "block": blocks,
            }

        return align

    fields = "n_a long, n_b long, n_groups long, n_links long, groups string, links binary, block long"
    return annotate(docs, text, fields, start, keep)


def _block_pairs(aligned: DataFrame) -> DataFrame:
    """Per block of documents: each linked pair of ids and the documents that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor()
        open_block, held = None, []

        def counted() -> pa.RecordBatch:
            pairs, n_docs = np.unique(np.concatenate([np.zeros(0, np.int64), *held]), return_counts=True)
            blocks = np.full(len(pairs), open_block or 0)
            return pa.RecordBatch.from_arrays([pa.array(blocks), pa.array(pairs), pa.array(n_docs)], ["block", "pair", "n"])

        for batch in batches:
            for block, links in zip(batch.column("block").to_pylist(), batch.column("links").to_pylist()):
                if block != open_block:
                    yield counted()
                    open_block, held = block, []
                held.append(_unpacked_links(links, decompressor)[0])
        yield counted()

    return aligned.select("block", "links").mapInArrow(count, "block long, pair long, n long")


def add_pair_counts(aligned: DataFrame) -> DataFrame:
    """Compare the links of ``align_documents`` with the whole collection's.

    A pair of ids counts the documents in which it is linked. ``n_best`` is the
    number of a document's links whose pair counts most among all pairs of its
    first id (ties included), ``count_sum`` the sum of the counts over all its links.
    Other columns stay, but for ``links`` and ``block``.
    """
    aligned = written(aligned, "token-links")
    pairs = written(_block_pairs(aligned), "token-pairs")
    counts = pairs.groupBy("pair").agg(F.sum("n").alias("n")).withColumn("a", F.shiftright("pair", 32))
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    judged = counts.join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    known = pairs.select("block", "pair").join(judged, "pair")
    kept = [c for c in aligned.columns if c not in ("links", "block")]

    def look_up(docs: pa.Table, found: pa.Table) -> pa.Table:
        decompressor = zstandard.ZstdDecompressor()
        pair, n, best = (found.column(c).to_numpy() for c in ("pair", "n", "best"))
        order = np.argsort(pair)
        pair, n, best = pair[order], n[order], best[order]
        n_best, count_sum = [], []
        for links in docs.column("links").to_pylist():
            own, times = _unpacked_links(links, decompressor)
            at = np.searchsorted(pair, own)
            n_best.append(int(times[best[at]].sum()))
            count_sum.append(int((times * n[at]).sum()))
        result = docs.select(kept).append_column("n_best", pa.array(n_best, pa.int64()))
        return result.append_column("count_sum", pa.array(count_sum, pa.int64()))

    schema = StructType([aligned.schema[c] for c in kept] + StructType.fromDDL("n_best long, count_sum long").fields)
    return aligned.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(look_up, schema)
