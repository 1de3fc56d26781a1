"""Quality rules: simple text statistics plus a likelihood ratio between trusted and raw text.

Words and word pairs are hashed into a fixed number of buckets. Two multinomials
over the buckets are counted from the whole corpus: one from trusted documents,
one from all of them. A document's score is the mean log-likelihood ratio of its
n-grams, so long and short documents compare, and one fixed threshold decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from sparsemat.llm.texts import TextFunction, annotate, text_slices

BUCKETS = 1 << 16
# Weight, in n-grams, of the raw distribution as the prior of the trusted one.
PRIOR = 65536.0
# Lowest mean log-likelihood ratio a kept document may have.
THRESHOLD = -0.3
# Labelled trusted documents used at most.
MAX_TRUSTED = 20_000

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\r\x0b\x0c"
_CONTINUATION = bytes(range(0x80, 0xC0))
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def ngram_buckets(hashes: np.ndarray) -> np.ndarray:
    """Bucket of every word and of every pair of neighbouring words."""
    pairs = hashes[:-1] * _MIX[0] ^ hashes[1:] * _MIX[1]
    return (np.concatenate((hashes, pairs * _MIX[2])) >> np.uint64(48)).astype(np.int64)


def repeated_words(hashes: np.ndarray) -> int:
    """Number of words inside three-word windows that occur at least twice in the text."""
    if len(hashes) < 4:
        return 0
    mixed = hashes * _MIX[0]
    windows = (mixed[:-2] ^ (hashes[1:-1] * _MIX[1])) * _MIX[2] + hashes[2:]
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    again = np.unique(again)
    at = np.minimum(np.searchsorted(again, windows), len(again) - 1)
    inside = np.zeros(len(hashes), dtype=bool)
    for shift in range(3):
        inside[shift : len(inside) - 2 + shift] |= again[at] == windows
    return int(inside.sum())


def repeated_lines(text: bytes) -> int:
    """Number of lines holding a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(_SPACES)]
    return len(lines) - len(set(lines))


def ngram_counts(docs: DataFrame, trusted: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Per bucket, the n-grams of all documents (``raw``) and of trusted ones (``trusted``).

    Every task adds up its documents before anything is shuffled.
    """
    flags = F.broadcast(trusted.select(F.col(doc_id).alias("trusted_id")).distinct())
    source = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("body"))
    source = source.join(flags, F.col("id") == F.col("trusted_id"), "left")
    source = source.select("body", F.col("trusted_id").isNotNull().alias("is_trusted"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch in batches:
            for part, texts in text_slices(batch, "body"):
                for body, is_trusted in zip(texts, part.column("is_trusted").to_pylist()):
                    buckets = ngram_buckets(word_hashes((body or b"").split()))
                    np.add.at(totals[0], buckets, 1)
                    if is_trusted:
                        np.add.at(totals[1], buckets, 1)
        used = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(totals[0][used]), pa.array(totals[1][used])], names=["bucket", "raw", "trusted"]
        )

    per_task = source.mapInArrow(count, "bucket long, raw long, trusted long")
    return per_task.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted"))


def bucket_weights(counts: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of each bucket; all zero while there is no trusted text."""
    raw, trusted = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for row in counts.collect():  # at most BUCKETS rows
        raw[row.bucket], trusted[row.bucket] = row.raw, row.trusted
    if not trusted.sum():
        return np.zeros(BUCKETS)
    background = (raw + 1) / (raw.sum() + BUCKETS)
    return np.log((trusted + PRIOR * background) / (trusted.sum() + PRIOR) / background)


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    threshold: float = THRESHOLD,
    keep: list[str] | None = None,
) -> DataFrame:
    """Text statistics, score and verdict of every document.

    ``labels`` holds trusted ids (``doc_id``); the ``MAX_TRUSTED`` with the
    smallest id hashes are used. Words are runs without ASCII white space.
    Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (too few words or too
    much repetition), ``score`` (0 without words) and ``kept``.
    """
    trusted = labels.select(doc_id).where(F.col(doc_id).isNotNull()).distinct()
    trusted = trusted.orderBy(F.xxhash64(doc_id), doc_id).limit(MAX_TRUSTED)
    weights = bucket_weights(ngram_counts(docs, trusted, doc_id, text))
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def start() -> TextFunction:
        weight = shared.value

        def judge(texts: list[bytes | None]) -> dict[str, list]:
            rows = []
            for body in texts:
                body = body or b""
                hashes = word_hashes(body.split())
                n_words, repeats = len(hashes), repeated_words(hashes)
                failed = n_words < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * n_words
                score = float(weight[ngram_buckets(hashes)].mean()) if n_words else 0.0
                rows.append((
                    n_words,
                    len(body.translate(None, _SPACES + _CONTINUATION)),
                    len(body) - len(body.translate(None, SYMBOLS)),
                    repeated_lines(body),
                    repeats,
                    failed,
                    score,
                    not failed and score >= threshold,
                ))
            names = "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed score kept".split()
            return dict(zip(names, map(list, zip(*rows))))

        return judge

    fields = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        " base_failed boolean, score double, kept boolean"
    )
    return annotate(docs, text, fields, start, keep)
