"""Finding benchmark questions and answers inside documents.

Texts are folded to words (ASCII letters lower-cased; letters, digits and every
non-ASCII character belong to words). Each run of ``window`` consecutive item
words is a pattern; an item with fewer words is one pattern as a whole. One
Aho-Corasick automaton over the patterns scans each document once, and hits are
mapped back to positions in the original text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparsemat.llm.texts import TextFunction, annotate

WINDOW = 10
# Item text held by every task; the patterns of one automaton take about ten times its block's text.
MAX_ITEM_BYTES = 64 << 20
BLOCK_BYTES = 1 << 20

_FOLD = bytes(
    b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20
    for b in range(256)
)


def fold_words(text: bytes | None) -> list[bytes]:
    """The lower-cased words of a text; none for NULL."""
    return text.translate(_FOLD).split() if text else []


def build_automaton(items: Iterable[tuple[str, bytes]], window: int) -> ahocorasick.Automaton | None:
    """An automaton whose patterns carry their number of words and the ids of the items they come from."""
    owners: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
    for item_id, text in items:
        words = fold_words(text)
        for start in range(max(1, len(words) - window + 1) if words else 0):
            owners[tuple(words[start : start + window])].add(item_id)
    if not owners:
        return None
    automaton = ahocorasick.Automaton()
    for words, ids in owners.items():
        automaton.add_word(f" {b' '.join(words).decode('latin-1')} ", (len(words), ids))
    automaton.make_automaton()
    return automaton


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word in code points of the original text."""
    inside = np.frombuffer(b" " + text.translate(_FOLD) + b" ", dtype=np.uint8) != 0x20
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    first_bytes = (np.frombuffer(text, dtype=np.uint8) & 0xC0) != 0x80
    points = np.concatenate(([0], np.cumsum(first_bytes)))
    return points[edges[::2]], points[edges[1::2]]


def benchmark_overlap(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    keep: list[str] | None = None,
) -> DataFrame:
    """Mark the words of each document that lie in a benchmark window.

    Adds ``n_words``, ``n_hit`` (words inside any occurrence of a window),
    ``hit_items`` (ids of the items found, as sorted distinct text) and
    ``hit_spans`` (maximal hit passages as code-point ranges of the original
    text). A NULL text has no words. Items without words never match; items
    that share an id count once, and a NULL id reads as empty text.

    The items are a query set held by every task: more than ``MAX_ITEM_BYTES``
    of them raise an error, and those within the bound are taken in blocks so
    that a task holds one automaton of bounded size at a time.
    """
    items = items.select(
        F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"), F.col(item_text).cast("binary").alias("body")
    ).where("body is not null")
    size = items.agg(F.coalesce(F.sum(F.octet_length("body")), F.lit(0))).first()[0]
    if size > MAX_ITEM_BYTES:
        raise ValueError(f"{size} bytes of benchmark items exceed {MAX_ITEM_BYTES}; pass them in several calls")
    blocks: list[list[tuple[str, bytes]]] = [[]]
    filled = 0
    for row in items.distinct().toLocalIterator():
        if filled > BLOCK_BYTES:
            blocks.append([])
            filled = 0
        blocks[-1].append((row.id, bytes(row.body)))
        filled += len(row.body)
    shared = docs.sparkSession.sparkContext.broadcast(blocks)

    def start() -> TextFunction:
        single = build_automaton(shared.value[0], window) if len(shared.value) == 1 else None

        def scan(texts: list[bytes | None]) -> dict[str, list]:
            words = [fold_words(t) for t in texts]
            hits: list[list[tuple[int, int]]] = [[] for _ in texts]
            found: list[set[str]] = [set() for _ in texts]
            for block in shared.value:
                automaton = single if len(shared.value) == 1 else build_automaton(block, window)
                if automaton is None:
                    continue
                for k, own in enumerate(words):
                    if own:
                        for end, (size, ids) in automaton.iter(f" {b' '.join(own).decode('latin-1')} "):
                            hits[k].append((end, size))
                            found[k] |= ids
            spans, n_hit = [], []
            for body, own, ends in zip(texts, words, hits):
                if not ends:
                    spans.append([])
                    n_hit.append(0)
                    continue
                closes = np.cumsum([len(w) + 1 for w in own])  # where the blank after each word stands
                change = np.zeros(len(own) + 1, dtype=np.int64)
                for end, size in ends:
                    last = int(np.searchsorted(closes, end))
                    change[last - size + 1] += 1
                    change[last + 1] -= 1
                hit = np.concatenate(([False], np.cumsum(change)[:-1] > 0, [False]))
                edges = np.flatnonzero(hit[1:] != hit[:-1])
                starts, stops = word_spans(body)
                spans.append([{"start": int(starts[a]), "end": int(stops[b - 1])} for a, b in edges.reshape(-1, 2)])
                n_hit.append(int(hit.sum()))
            return {
                "n_words": [len(w) for w in words],
                "n_hit": n_hit,
                "hit_items": [sorted(f) for f in found],
                "hit_spans": spans,
            }

        return scan

    fields = "n_words long, n_hit long, hit_items array<string>, hit_spans array<struct<start: long, end: long>>"
    return annotate(docs, text, fields, start, keep)
