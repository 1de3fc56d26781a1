"""Token ids in binary files from which single documents can be read.

A file follows the seekable zstandard format: one independent frame per document
with its ids as little-endian unsigned 32-bit integers, and at the end a seek
table with every frame's compressed size, plain size and checksum (the low half of
XXH64 over the plain bytes). Any zstandard tool can decompress such a file. Before
the seek table stands a frame that those tools skip; it holds the file's place in
the collection and the ids of its documents.

Spark's text writer stores the files, so only complete ones appear, on any file
system, also where a task runs twice. It ends every row with a separator; one
row makes one file here, and the separator is the format's closing number.
"""

from __future__ import annotations

import json
import os
import re
import struct
from array import array
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from sparsemat.llm.texts import TextFunction, annotate, written
from sparsemat.llm.token_counts import byte_letters
from sparsemat.operators.joins import lookup_join

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
# Compressed bytes after which a file is closed; a longer document makes a longer file.
FILE_BYTES = 16 << 20
CACHED_WORDS = 250_000
LONGEST_CACHED = 100

# The parts of a word that are merged on their own, as tokenizer files state them, and the same for Latin letters only.
WORD_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
latin_parts = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+").findall
is_latin = re.compile("[!-~À-ÖØ-öø-ÿ]*").fullmatch
WORD_END = b"\xff"  # no UTF-8 text holds this byte

SKIPPED, SEEK_TABLE = 0x184D2A5D, 0x184D2A5E  # frame types
CLOSING = "±ê\u0092\u008f"  # 0x8F92EAB1, least significant byte first
HAS_CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])


def word_merger(tokenizer: str) -> tiktoken.CoreBPE | None:
    """Merges the bytes of a word part closed by ``WORD_END``; None if the tokenizer doesn't split text by ``WORD_PARTS``."""
    content = json.loads(tokenizer)
    model, steps = content["model"], (content["normalizer"] or {}).get("normalizers", [])
    splits = (content["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    known = splits[0].get("pattern") == {"Regex": WORD_PARTS} and model.get("end_of_word_suffix") == "</w>"
    if not known or [step["type"] for step in steps] != ["NFC", "Replace", "Lowercase"]:
        return None
    letters, special = byte_letters(), {token["content"] for token in content["added_tokens"]}
    ranks = {}
    for token, rank in model["vocab"].items():
        if token not in special:
            stem = token.removesuffix("</w>")
            ranks[bytes(letters[c] for c in stem) + WORD_END * (stem != token)] = rank
    return tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})._core_bpe


class WordEncoder:
    """Encodes texts word by word, each word once while it is remembered.

    Right for tokenizers that drop white space and never join what it parts.
    Words in Latin letters take a short way to the same ids; the tokenizer itself encodes all others.
    """

    def __init__(self, tokenizer: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
        self._tokenizer, self._merger = Tokenizer.from_str(tokenizer), word_merger(tokenizer)
        self._known: dict[bytes, bytes] = {}

    def _learn(self, words: list[bytes]) -> None:
        others = []
        for word in words:
            text = word.decode()
            if self._merger is None or not is_latin(text) or "<|" in text:
                others.append(word)
                continue
            ids = array("I")
            for part in latin_parts(text.lower()):
                ids.extend(self._merger.encode_single_piece(part.encode() + WORD_END))
            self._known[word] = ids.tobytes()
        for k in range(0, len(others), 10_000):
            some = others[k : k + 10_000]
            found = self._tokenizer.encode_batch_fast([w.decode() for w in some], add_special_tokens=False)
            self._known.update((w, array("I", f.ids).tobytes()) for w, f in zip(some, found))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Packed ids of each UTF-8 text."""
        words = [text.split() for text in texts]
        fresh = list(set(chain.from_iterable(words)) - self._known.keys())
        self._learn(fresh)
        encoded = [b"".join(map(self._known.__getitem__, w)) for w in words]
        # Frequent words are among the first; once there is no room, the others are learnt again when they return.
        full = len(self._known) > CACHED_WORDS
        for word in fresh:
            if full or len(word) > LONGEST_CACHED:
                del self._known[word]
        return encoded


def packed_file(place: tuple[int, int], doc_ids: list[int | None], frames: list[bytes], entries: np.ndarray) -> bytes:
    """A whole file but for its closing number; documents without an id come first."""
    known = np.array([d for d in doc_ids if d is not None], dtype="<i8").tobytes()
    listed = struct.pack("<III", *place, doc_ids.count(None)) + known
    table = entries.tobytes() + struct.pack("<IB", len(frames), HAS_CHECKSUMS)
    skipped = struct.pack("<II", SKIPPED, len(listed)) + listed
    return b"".join([*frames, skipped, struct.pack("<II", SEEK_TABLE, len(table) + 4), table])


def file_index(content: memoryview) -> tuple[tuple[int, int], list[int | None], np.ndarray]:
    """A file's place, its documents' ids and its seek table."""
    count, flags, closing = struct.unpack("<IBI", content[-9:])
    if closing != 0x8F92EAB1 or flags != HAS_CHECKSUMS:
        raise ValueError("not a file of token ids")
    start = len(content) - 9 - count * ENTRY.itemsize
    entries = np.frombuffer(content[start:-9], dtype=ENTRY)
    listed = content[int(entries["packed"].sum(dtype=np.int64)) + 8 : start - 8]
    *place, n_null = struct.unpack("<III", listed[:12])
    return tuple(place), [None] * n_null + np.frombuffer(listed[12:], dtype="<i8").tolist(), entries


def _encoded(docs: DataFrame, doc_id: str, text: str, tokenizer: str, end_id: int | None) -> DataFrame:
    """One frame per document with its checksum and plain size."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = b"" if end_id is None else struct.pack("<I", end_id)

    def start() -> TextFunction:
        encoder, compressor = WordEncoder(shared.value), zstandard.ZstdCompressor()

        def encode(texts: list[bytes | None]) -> dict[str, list]:
            plain = [ids + end for ids in encoder.encode([t or b"" for t in texts])]
            return {
                "frame": [compressor.compress(p) for p in plain],
                "plain": [len(p) for p in plain],
                "checksum": [xxh64_intdigest(p) & 0xFFFFFFFF for p in plain],
            }

        return encode

    source = docs.select(
        F.col(doc_id).cast("long").alias("id"), F.monotonically_increasing_id().alias("row"), F.col(text).alias("body")
    )
    return annotate(source, "body", "frame binary, plain long, checksum long", start, keep=["id", "row"])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather ordered frames into whole files, one row each."""
    part, number, size = TaskContext.get().partitionId(), 0, 0
    ids, frames, entries = [], [], []

    def closed() -> pa.RecordBatch:
        body = packed_file((part, number), ids, frames, np.array(entries, dtype=ENTRY))
        return pa.RecordBatch.from_arrays([pa.array([body], pa.binary())], names=["value"])

    for batch in batches:
        for doc, frame, plain, checksum in zip(*(batch.column(c).to_pylist() for c in ("id", "frame", "plain", "checksum"))):
            ids.append(doc)
            frames.append(frame)
            entries.append((len(frame), plain, checksum))
            size += len(frame)
            if size >= FILE_BYTES:
                yield closed()
                number, size, ids, frames, entries = number + 1, 0, [], [], []
    if frames:
        yield closed()


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | None = None,
    end_id: int | None = END_ID,
    doc_id: str = "doc_id",
    text: str = "text",
) -> None:
    """Encode every whole text and store the ids under ``path``, in ascending order of integer document ids.

    ``end_id`` closes every document (None: nothing does). NULL text is empty.
    Every row is a document of its own; those without an id come first, and
    repeated ids keep the table's order. ``tokenizer_file`` must drop white space; by default it is
    the word tokenizer in the folder TOKENIZER_DIR. ``path/catalog`` lists the
    files with their range of ids and the number of token ids before them.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        tokenizer = file.read()
    frames = written(_encoded(docs, doc_id, text, tokenizer, end_id), "token-frames")
    total = frames.agg(F.sum(F.octet_length("frame").cast("long"))).first()[0] or 0
    ordered = frames.repartitionByRange(total // FILE_BYTES + 1, "id", "row").sortWithinPartitions("id", "row")
    files = ordered.mapInArrow(_pack, "value binary").select(F.col("value").cast("string"))
    writer = files.write.option("maxRecordsPerFile", 1).option("compression", "none")
    writer.option("lineSep", CLOSING).option("encoding", "ISO-8859-1").text(f"{path}/files")
    _catalog(docs.sparkSession, path).write.parquet(f"{path}/catalog")


def _stored(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    return spark.read.format("binaryFile").load(paths).where("length > 0").select("path", "content")


def _catalog(spark: SparkSession, path: str) -> DataFrame:
    """One row per file; the running total therefore orders files, not documents."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                (part, number), ids, entries = file_index(memoryview(content.as_buffer()))
                known = [d for d in ids if d is not None] or [None]
                n_ids = int(entries["plain"].sum(dtype=np.int64)) // 4
                rows.append((name, part, number, known[0], known[-1], len(ids), n_ids))
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema=schema)

    kinds = [pa.string()] + [pa.int64()] * 6
    schema = pa.schema(list(zip(["path", "part", "number", "first_id", "last_id", "n_docs", "n_ids"], kinds)))
    files = _stored(spark, f"{path}/files").mapInArrow(
        describe, "path string, part long, number long, first_id long, last_id long, n_docs long, n_ids long"
    )
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("ids_before", F.coalesce(F.sum("n_ids").over(before), F.lit(0).cast("long")))


def read_token_files(spark: SparkSession, path: str, wanted: Sequence[int] | None = None) -> DataFrame:
    """``doc_id``, ``start`` (token ids in all documents before it), ``n_tokens`` and ``token_ids`` (packed) from files.

    With ``wanted`` only files that may hold those documents are opened and only
    their frames decompressed. A frame that doesn't fit its checksum is an error.
    """
    catalog = spark.read.parquet(f"{path}/catalog")
    paths: str | list[str] = f"{path}/files"
    if wanted is not None:
        wanted = sorted(set(wanted))
        asked = spark.createDataFrame([(d,) for d in wanted], "id long")
        holding = catalog.join(asked, F.col("id").between(F.col("first_id"), F.col("last_id")), "left_semi")
        paths = [row.path for row in holding.select("path").collect()]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor, chosen = zstandard.ZstdDecompressor(), None if wanted is None else set(wanted)
        for batch in batches:
            for content in batch.column("content"):
                view = memoryview(content.as_buffer())
                (part, number), ids, entries = file_index(view)
                ends = np.cumsum(entries["packed"], dtype=np.int64)
                starts = (np.cumsum(entries["plain"], dtype=np.int64) - entries["plain"]) // 4
                rows, size = [], 0
                for k, doc in enumerate(ids):
                    if chosen is not None and doc not in chosen:
                        continue
                    plain = decompressor.decompress(view[ends[k] - entries["packed"][k] : ends[k]])
                    if xxh64_intdigest(plain) & 0xFFFFFFFF != entries["checksum"][k]:
                        raise ValueError(f"the token ids of document {doc} are damaged")
                    rows.append((doc, part, number, int(starts[k]), len(plain) // 4, plain))
                    size += len(plain)
                    if size >= FILE_BYTES:
                        yield batch_of(rows)
                        rows, size = [], 0
                yield batch_of(rows)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    names = ["doc_id", "part", "number", "start", "n_tokens"]
    schema = pa.schema([(name, pa.int64()) for name in names] + [("token_ids", pa.binary())])
    fields = ", ".join(f"{name} long" for name in names) + ", token_ids binary"
    if not paths:
        return spark.createDataFrame([], fields).drop("part", "number")
    found = _stored(spark, paths).mapInArrow(unpack, fields)
    placed = lookup_join(found, catalog.select("part", "number", "ids_before"), ["part", "number"])
    return placed.select("doc_id", (F.col("start") + F.col("ids_before")).alias("start"), "n_tokens", "token_ids")
