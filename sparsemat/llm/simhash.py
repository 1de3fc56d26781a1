"""Near-duplicates by SimHash fingerprints that differ in few bits.

Close fingerprints are found through anchor points. Two 64-bit fingerprints at
distance ``d`` agree within ``d // 2`` bits in one 32-bit half. In each half the
anchors are the words of a Hamming code over 31 bits (the last bit is kept as it
is): every value lies within one bit of an anchor, the covering radius. Two halves
that differ in up to two bits have a value between them, one bit from either, so
the anchor of that value is within reach of both: covering radius plus one. Each
fingerprint is copied to all anchors within that reach (17 on average per half),
and only fingerprints that share an anchor are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sparsemat.llm.components import components
from sparsemat.llm.texts import TextFunction, annotate, written

SHINGLE_WORDS = 4
MAX_BITS = 4  # the anchors below cover no more
SEED = 42
# Fingerprints of one anchor compared in one go; more are compared chunk by chunk in tasks of their own.
CHUNK = 8192

_LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
# For each bit of the position 1..31 of a code bit, the code bits whose position has it.
_CHECKS = [sum(1 << (p - 1) for p in range(1, 32) if p >> k & 1) for k in range(5)]


def fingerprint(text: bytes | None, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of all word shingles, repeats included; 0 without words. ASCII letters are lower-cased."""
    words = text.translate(_LOWER).split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle, len(words))
    bounds = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
    hashes = np.fromiter(
        map(xxh64_intdigest, (joined[a:b] for a, b in bounds), repeat(SEED)), np.uint64, len(words) - size + 1
    )
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, len(hashes), 1 << 14):
        part = hashes[k : k + (1 << 14)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def anchors(halves: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All anchors within reach of each 32-bit value, as (positions in ``halves``, anchors)."""
    code, spare = halves & np.uint64(0x7FFFFFFF), halves & np.uint64(0x80000000)
    wrong = np.zeros(len(halves), dtype=np.uint64)  # position of the bit that parts the value from its anchor
    for k, check in enumerate(_CHECKS):
        wrong |= (np.bitwise_count(code & np.uint64(check)) & 1).astype(np.uint64) << np.uint64(k)

    def flipped(values: np.ndarray, position: np.ndarray | int) -> np.ndarray:
        return values ^ (np.uint64(1) << np.asarray(position, dtype=np.uint64) >> np.uint64(1))

    nearest = flipped(code, wrong)  # position 0 flips nothing
    everyone = np.arange(len(halves))
    yield everyone, nearest | spare
    yield everyone, nearest | spare ^ np.uint64(0x80000000)
    for position in range(1, 32):
        other = wrong ^ np.uint64(position)
        pair = np.flatnonzero((wrong != 0) & (other > position))
        yield pair, flipped(flipped(code[pair], position), other[pair]) | spare[pair]


def to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copy fingerprints to their anchors; the anchor's top bit tells the half."""
    for batch in batches:
        values = np.asarray(batch.column(0)).view(np.uint64)
        for half in (0, 1):
            for at, anchor in anchors(values >> np.uint64(32 * half) & np.uint64(0xFFFFFFFF)):
                anchor = anchor | np.uint64(half << 32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(values[at].view(np.int64))], names=["anchor", "print"]
                )


def forest(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect all fingerprints within ``max_bits`` of each other, one fewer than each cluster's size."""
    left = prints.view(np.uint64)
    while len(left) > 1:
        waiting, left = [left[0]], left[1:]
        while waiting and len(left):
            one = waiting.pop()
            close = np.bitwise_count(left ^ one) <= max_bits
            if close.any():
                near, left = left[close], left[~close]
                waiting += list(near)
                yield from zip(repeat(int(one.view(np.int64))), near.view(np.int64).tolist())


def link_groups(groups: DataFrame, max_bits: int, chunk: int) -> DataFrame:
    """Links (``a``, ``b``) within each anchor's fingerprints.

    A task streams its anchors in order and holds at most ``chunk`` fingerprints.
    Those of an anchor with more are also returned with the number of their
    chunk (``a``, ``anchor``, ``chunk``), so that chunks can meet each other.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_key, held, number = np.empty(0, np.int64), np.empty(0, np.int64), 0

        def rows(keys: np.ndarray, prints: np.ndarray, chunk_number: int | None) -> pa.RecordBatch:
            links: list[tuple[int, int]] = []
            cuts = np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))
            sizes = np.diff(cuts)
            pairs = cuts[:-1][sizes == 2]
            close = np.bitwise_count((prints[pairs] ^ prints[pairs + 1]).view(np.uint64)) <= max_bits
            links += zip(prints[pairs[close]].tolist(), prints[pairs[close] + 1].tolist())
            for first, size in zip(cuts[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist()):
                links += forest(prints[first : first + size], max_bits)
            links = list(dict.fromkeys(links))
            extra = len(keys) if chunk_number is not None else 0
            none = [None] * len(links)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([a for a, _ in links] + prints[:extra].tolist(), pa.int64()),
                    pa.array([b for _, b in links] + [None] * extra, pa.int64()),
                    pa.array(none + keys[:extra].tolist(), pa.int64()),
                    pa.array(none + [chunk_number] * extra, pa.int64()),
                ],
                names=["a", "b", "anchor", "chunk"],
            )

        for batch in batches:
            if not batch.num_rows:
                continue
            held_key = np.concatenate((held_key, np.asarray(batch.column(0))))
            held = np.concatenate((held, np.asarray(batch.column(1))))
            last = int(np.searchsorted(held_key, held_key[-1]))  # where the anchor that may go on starts
            if last:
                first = int(np.searchsorted(held_key, held_key[0], side="right")) if number else 0
                for at in range(0, first, chunk):  # the end of an anchor whose earlier chunks are out
                    end = min(first, at + chunk)
                    yield rows(held_key[at:end], held[at:end], number)
                    number += 1
                if last > first:
                    yield rows(held_key[first:last], held[first:last], None)
                held_key, held, number = held_key[last:], held[last:], 0
            while len(held) > chunk:
                yield rows(held_key[:chunk], held[:chunk], number)
                held_key, held, number = held_key[chunk:], held[chunk:], number + 1
        if len(held):
            yield rows(held_key, held, number if number else None)

    return groups.mapInArrow(link, "a long, b long, anchor long, chunk long")


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS, chunk: int = CHUNK) -> DataFrame:
    """Links between distinct fingerprints (one long column) that join all within ``max_bits`` bits."""
    if max_bits > MAX_BITS:
        raise ValueError(f"anchors cover up to {MAX_BITS} differing bits, not {max_bits}")
    placed = prints.mapInArrow(to_anchors, "anchor long, print long")
    placed = placed.repartition("anchor").sortWithinPartitions("anchor")
    found = written(link_groups(placed, max_bits, chunk), "links")
    links = found.where("b is not null").select("a", "b")
    large = found.where("chunk is not null")
    chunks = large.groupBy("anchor").agg((F.max("chunk") + 1).alias("chunks"))
    # Every two chunks of one anchor meet in a group of their own.
    meeting = large.join(chunks, "anchor").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    meeting = meeting.where("other != chunk").select(
        F.xxhash64("anchor", F.least("chunk", "other"), F.greatest("chunk", "other")).alias("anchor"), "a"
    )
    meeting = meeting.repartition("anchor").sortWithinPartitions("anchor")
    if not large.isEmpty():
        links = links.unionByName(link_groups(meeting, max_bits, 4 * chunk).where("b is not null").select("a", "b"))
    return links


def near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Id, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest id that links lead to, the document's
    own included. A text without words (or NULL) has fingerprint zero and is
    linked like any other. Repeated rows are returned as often as they come.
    """

    def start() -> TextFunction:
        def prints(texts: list[bytes | None]) -> dict[str, list]:
            values = np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64)
            return {"print": values.view(np.int64)}

        return prints

    keyed = written(annotate(docs, text, "print long", start, keep=[doc_id]), "fingerprints")
    distinct = keyed.groupBy("print").agg(F.min(doc_id).alias("first"))
    roots = components(close_pairs(distinct.select("print"), max_bits))
    known = distinct.join(roots, F.col("print") == F.col("node"), "left")
    known = known.select("print", "first", F.coalesce("root", "print").alias("root"))
    lowest = known.groupBy("root").agg(F.min("first").alias("component_id"))
    component = known.join(lowest, "root").select("print", "component_id")
    digits = F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint")
    return keyed.join(component, "print").select(doc_id, digits, "component_id")
