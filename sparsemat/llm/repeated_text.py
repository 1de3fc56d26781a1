"""Removing byte strings that occur more than once in a collection of texts.

Every string of ``length`` bytes is filed under its smallest 32-byte gram (by
hash, leftmost on ties). Equal strings have the same gram at the same offset, so
they can only meet in that gram's group. Neighbouring strings with one gram form
a piece of text, and equal pieces are counted without comparing them further.

Different pieces of one group are compared column by column. They are lined up
at the gram and read from the last column to the first; each round puts one more
byte in front of every piece and updates the sorted order of all pieces (the
positional Burrows-Wheeler transform of the group) and the common prefixes of
neighbours. A string is repeated where that prefix reaches ``length``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from sparsemat.llm.texts import Scratch, TextFunction, annotate, text_slices

LENGTH = 400
GRAM = 32
# Strings of one text taken at a time, to bound memory on very long texts.
BLOCK = 1 << 19
# Pieces compared together; the strings of a larger group are compared by hash instead.
MAX_PIECES = 20_000

_BYTE_VALUES = np.random.default_rng(1).integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def gram_hashes(codes: np.ndarray) -> np.ndarray:
    """Hash of the 32 bytes from each position, doubling the hashed length five times."""
    hashes, factor = _BYTE_VALUES[codes], 0x9E3779B97F4A7C15
    for size in (1, 2, 4, 8, 16):
        hashes = hashes[:-size] * np.uint64(factor) + hashes[size:]
        factor = factor * factor % (1 << 64)
    return hashes ^ hashes >> np.uint64(29)


def smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest value in every window, the leftmost on ties."""
    count = len(values) - width + 1
    blocks = -(-len(values) // width)
    keyed = np.full(blocks * width, np.iinfo(np.uint64).max)
    keyed[: len(values)] = values & np.uint64(0xFFFFFFFF00000000) | np.arange(len(values), dtype=np.uint64)
    keyed = keyed.reshape(blocks, width)
    to_left = np.minimum.accumulate(keyed, axis=1).ravel()
    to_right = np.minimum.accumulate(keyed[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(to_right[:count], to_left[width - 1 :][:count]) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def cut_pieces(text: bytes, length: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(first string's start, number of strings, gram's offset in the first, gram hash, content hash) of each piece."""
    for block in range(0, len(text) - length + 1, BLOCK):
        part = text[block : block + BLOCK + length - 1]
        hashes = gram_hashes(np.frombuffer(part, dtype=np.uint8))
        grams = smallest_in_windows(hashes, length - GRAM + 1)
        starts = np.concatenate(([0], np.flatnonzero(np.diff(grams)) + 1))
        counts = np.diff(np.concatenate((starts, [len(grams)])))
        at = grams[starts]
        for start, count, gram, value in zip(
            starts.tolist(), counts.tolist(), at.tolist(), hashes[at].view(np.int64).tolist()
        ):
            body = xxh3_64_intdigest(part[start : start + count + length - 1])
            yield block + start, count, gram - start, value, body - (1 << 63)


def repeated_strings(
    groups: np.ndarray, leads: np.ndarray, counts: np.ndarray, bodies: list[bytes], length: int
) -> np.ndarray:
    """For pieces sorted by group, which of their strings occur in another piece (pieces x offset from the gram)."""
    reach = length - GRAM  # most bytes before the gram
    columns = np.full((reach + length, len(bodies)), -1, dtype=np.int16)
    for k, (lead, body) in enumerate(zip(leads.tolist(), bodies)):
        columns[reach - lead : reach - lead + len(body), k] = np.frombuffer(body, dtype=np.uint8)
    found = np.zeros((reach + 1, len(bodies)), dtype=bool)
    order = np.arange(len(bodies))
    common = np.zeros(len(bodies) + 1, dtype=np.int64)  # prefix shared with the piece before, in sorted order
    keys = groups.astype(np.int64) * 257 + 1
    for column in range(reach + length - 1, -1, -1):
        key = (keys + columns[column])[order]
        moved = np.argsort(key, kind="stable")
        key = key[moved]
        same = np.flatnonzero((key[1:] == key[:-1]) & (columns[column][order[moved[1:]]] >= 0))
        fresh = np.zeros(len(bodies) + 1, dtype=np.int64)
        if len(same):
            between = np.stack((moved[same] + 1, moved[same + 1] + 1), axis=1).ravel()
            fresh[same + 1] = np.minimum.reduceat(common, between)[::2] + 1
        order, common = order[moved], fresh
        if column <= reach:
            found[column, order] = np.maximum(common[:-1], common[1:]) >= length
    for k, (lead, count) in enumerate(zip(leads.tolist(), counts.tolist())):
        found[: reach - lead, k] = False
        found[reach - lead + count :, k] = False
    return found.T


def runs(flags: np.ndarray) -> np.ndarray:
    """Start and end of every run of true values."""
    padded = np.concatenate(([False], flags, [False]))
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2)


def _packed(docs: DataFrame) -> DataFrame:
    """Texts are stored and shuffled compressed; every step unpacks one text at a time."""

    def start() -> TextFunction:
        compressor = zstandard.ZstdCompressor()
        return lambda texts: {"body": [compressor.compress(t) for t in texts]}

    return annotate(docs, "text", "body binary", start, keep=["row", "id"])


def _pieces(docs: DataFrame, length: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for part, bodies in text_slices(batch, "body"):
                rows = [
                    (doc, *piece)
                    for doc, body in zip(part.column("row").to_pylist(), bodies)
                    for piece in cut_pieces(unpack(body), length)
                ]
                table = np.array(rows, dtype=np.int64).reshape(-1, 6)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in table.T.copy()], names=names)

    names = ["row", "first", "strings", "lead", "gram", "content"]
    return docs.mapInArrow(cut, ", ".join(f"{name} long" for name in names))


def _piece_texts(wanted: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    """Attach the text of each wanted piece."""
    own = F.collect_list(F.struct("first", "strings", "lead", "gram", "copies")).alias("own")
    joined = docs.join(wanted.groupBy("row").agg(own), "row")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for part, bodies in text_slices(batch, "body"):
                pieces = [
                    {"row": row, **p, "piece": text[p["first"] : p["first"] + p["strings"] + length - 1]}
                    for row, body, own in zip(part.column("row").to_pylist(), bodies, part.column("own").to_pylist())
                    for text in [unpack(body)]
                    for p in own
                ]
                yield pa.RecordBatch.from_pylist(pieces, schema=schema)

    numbers = ["row", "first", "strings", "lead", "gram", "copies"]
    schema = pa.schema([(name, pa.int64()) for name in numbers] + [("piece", pa.binary())])
    return joined.mapInArrow(extract, ", ".join(f"{name} long" for name in numbers) + ", piece binary")


def _compare(pieces: DataFrame, length: int, max_pieces: int) -> DataFrame:
    """Ranges (``start``, ``end``) of repeated text in single pieces, group by group.

    Strings of groups with over ``max_pieces`` pieces come back one by one with
    their hash instead.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], names=["row", "start", "end", "hash", "copies"]
            )

        def columns_of(held: pa.Table) -> tuple[np.ndarray, ...]:
            return tuple(held.column(c).to_numpy() for c in ("row", "first", "strings", "lead", "gram", "copies"))

        def compared(held: pa.Table) -> pa.RecordBatch:
            row, first, strings, lead, gram, copies = columns_of(held)
            group = np.concatenate(([0], np.cumsum(gram[1:] != gram[:-1])))
            found = repeated_strings(group, lead, strings, held.column("piece").to_pylist(), length)
            rows = []
            for k in np.flatnonzero((copies == 1) & found.any(axis=1)).tolist():
                base = int(first[k] + lead[k]) - (length - GRAM)
                rows += [(int(row[k]), base + a, base + b - 1 + length, None, None) for a, b in runs(found[k]).tolist()]
            return out(rows)

        def hashed(held: pa.Table) -> Iterator[pa.RecordBatch]:
            row, first, strings, _, _, copies = columns_of(held)
            for k, text in enumerate(held.column("piece").to_pylist()):
                yield out([
                    (int(row[k]), int(first[k]) + p, int(first[k]) + p + length, xxh3_128_digest(text[p : p + length]), int(copies[k]))
                    for p in range(int(strings[k]))
                ])

        held, large = None, None  # pieces waiting; the gram whose group is too large
        for batch in batches:
            if not batch.num_rows:
                continue
            fresh = pa.Table.from_batches([batch])
            held = fresh if held is None else pa.concat_tables([held, fresh])
            grams = held.column("gram").to_numpy()
            if large is not None:
                rest = int(np.searchsorted(grams, large, side="right"))
                yield from hashed(held.slice(0, rest))
                held, grams = held.slice(rest), grams[rest:]
                if not len(grams):
                    continue
                large = None
            last = int(np.searchsorted(grams, grams[-1]))  # where the group that may go on starts
            if len(grams) - last > max_pieces:
                large = int(grams[-1])
                yield from hashed(held.slice(last))
                held = held.slice(0, last)
                if last:
                    yield compared(held)
                held = held.slice(last)
            elif last > max_pieces // 4:
                yield compared(held.slice(0, last))
                held = held.slice(last)
        if held is not None and len(held):
            yield compared(held)

    return pieces.mapInArrow(compare, "row long, start long, end long, hash binary, copies long")


def repeated_ranges(docs: DataFrame, scratch: Scratch, length: int = LENGTH, max_pieces: int = MAX_PIECES) -> DataFrame:
    """Byte ranges (``row``, ``start``, ``end``) that together cover all repeated strings; they may overlap.

    ``docs`` has a unique ``row`` and a packed ``body``.
    """
    pieces = scratch.write(_pieces(docs, length), "pieces")
    kinds = pieces.groupBy("gram", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("row", "first", "strings", "lead")).alias("one")
    )
    kinds = scratch.write(kinds, "piece-kinds")
    copied = kinds.where("copies > 1").select("gram", "content")
    whole = pieces.join(copied, ["gram", "content"], "left_semi")
    whole = whole.select("row", F.col("first").alias("start"), (F.col("first") + F.col("strings") + length - 1).alias("end"))
    # Groups in which different pieces meet and not all are copied as a whole.
    mixed = kinds.groupBy("gram").agg(F.count("*").alias("n"), F.min("copies").alias("least")).where("n > 1 and least = 1")
    wanted = kinds.join(mixed.select("gram"), "gram", "left_semi").select("gram", "copies", "one.*")
    texts = _piece_texts(wanted, docs, length)
    found = _compare(texts.repartition("gram").sortWithinPartitions("gram"), length, max_pieces)
    found = scratch.write(found, "repeats")
    partial = found.where("hash is null").select("row", "start", "end")
    single = found.where("hash is not null")
    again = single.groupBy("hash").agg(F.sum("copies").alias("n")).where("n > 1").select("hash")
    again = single.join(again, "hash", "left_semi").where("copies = 1").select("row", "start", "end")
    return whole.unionByName(partial).unionByName(again)


def remove_repeats(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH, max_pieces: int = MAX_PIECES
) -> DataFrame:
    """Id, ``n_bytes``, ``removed`` (maximal byte ranges) and ``kept`` (the other bytes, joined) of every document.

    A byte goes if a string of ``length`` bytes that covers it also starts
    anywhere else, in the same document or another; matches never cross
    documents. Strings are judged on the input, not on what is left. Every row is
    a document of its own, also where ids repeat or are NULL; NULL text is empty.
    """
    source = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(doc_id).alias("id"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    scratch = Scratch(docs.sparkSession)
    source = scratch.write(_packed(source), "numbered-texts")  # row numbers must not change when a task runs again
    ranges = repeated_ranges(source.select("row", "body"), scratch, length, max_pieces)
    lists = ranges.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    lists = scratch.write(lists, "repeats-by-text")
    scratch.drop("pieces", "piece-kinds", "repeats")
    joined = source.join(lists, "row", "left")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for part, bodies in text_slices(batch, "body"):
                sizes: list[int] = []
                removed, kept = [], []
                for packed, ranges in zip(bodies, part.column("ranges").to_pylist()):
                    body = unpack(packed)
                    sizes.append(len(body))
                    merged: list[list[int]] = []
                    for start, end in sorted((r["start"], r["end"]) for r in ranges or []):
                        if merged and start <= merged[-1][1]:
                            merged[-1][1] = max(merged[-1][1], end)
                        else:
                            merged.append([start, end])
                    cuts = [0, *(x for pair in merged for x in pair), len(body)]
                    kept.append(b"".join([body[a:b] for a, b in zip(cuts[::2], cuts[1::2])]))
                    removed.append([{"start": a, "end": b} for a, b in merged])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        pa.array(sizes, pa.int64()),
                        pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                        pa.array(kept, pa.binary()),
                    ],
                    names=[doc_id, "n_bytes", "removed", "kept"],
                )

    fields = StructType.fromDDL("n_bytes long, removed array<struct<start: long, end: long>>, kept binary").fields
    return joined.mapInArrow(remove, StructType([StructField(doc_id, source.schema["id"].dataType), *fields]))
