"""Language identification with a small recurrent network over bytes.

Two gated recurrent units read the text, one forwards and one backwards, and give
every byte a probability per language; a document's probabilities are the mean
over its bytes. The network is trained in numpy by backpropagation through time
on a bounded sample of labelled documents. Whole texts are read, cut into
segments that run side by side.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparsemat.llm.texts import TextFunction, annotate

UNKNOWN = "und"
# Labelled documents per language used for training, and excerpts taken from each.
SAMPLE_PER_LANGUAGE = 400
EXCERPTS = 4
# Parts of a language that are thinned out on their own, so that no task reads all its candidates.
SAMPLE_PARTS = 16
HIDDEN = 8
SEGMENT = 128
LANES = 2048
TRAIN_SEGMENT = 48
TRAIN_BATCH = 256
TRAIN_STEPS = 200
LEARNING_RATE = 0.02


@dataclass
class Network:
    """Weights of both directions (first axis) and of the output layer.

    ``table`` holds what each byte adds to the update, reset and candidate gates.
    """

    languages: list[str]
    table: np.ndarray  # 2 x 3H x 256
    recurrent: np.ndarray  # 2 x 3H x H
    output: np.ndarray  # languages x 2H
    bias: np.ndarray  # languages x 1


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def read(net: Network, codes: np.ndarray, record: list | None = None) -> np.ndarray:
    """Hidden states (steps x 2H x lanes) of byte columns ``codes`` (steps x lanes)."""
    steps, lanes = codes.shape
    size = net.recurrent.shape[2]
    hidden = np.zeros((2, size, lanes), dtype=np.float32)
    states = np.empty((steps, 2, size, lanes), dtype=np.float32)
    for step in range(steps):
        back = steps - 1 - step
        given = np.stack((net.table[0].take(codes[step], axis=1), net.table[1].take(codes[back], axis=1)))
        carried = net.recurrent @ hidden
        gates = sigmoid(given[:, : 2 * size] + carried[:, : 2 * size])
        update, reset = gates[:, :size], gates[:, size:]
        candidate = np.tanh(given[:, 2 * size :] + reset * carried[:, 2 * size :])
        if record is not None:
            record.append((hidden, carried[:, 2 * size :], update, reset, candidate))
        hidden = candidate + update * (hidden - candidate)
        states[step, 0], states[back, 1] = hidden
    return states.reshape(steps, 2 * size, lanes)


def label_bytes(net: Network, states: np.ndarray) -> np.ndarray:
    """Probability of each language at every byte (steps x languages x lanes)."""
    scores = net.output @ states + net.bias
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def gradients(net: Network, codes: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy at every byte; ``wanted`` is one language per lane."""
    steps, lanes = codes.shape
    size = net.recurrent.shape[2]
    record: list = []
    states = read(net, codes, record)
    error = label_bytes(net, states)
    error[:, wanted, np.arange(lanes)] -= 1
    error /= steps * lanes
    output = np.einsum("tcb,thb->ch", error, states)
    bias = error.sum(axis=(0, 2))[:, None]
    above = (net.output.T @ error).reshape(steps, 2, size, lanes)
    table, recurrent = np.zeros_like(net.table), np.zeros_like(net.recurrent)
    flowing = np.zeros((2, size, lanes), dtype=np.float32)
    every = np.arange(256)
    for step in range(steps - 1, -1, -1):
        back = steps - 1 - step
        hidden, carried, update, reset, candidate = record[step]
        flowing = flowing + np.stack((above[step, 0], above[back, 1]))
        at_candidate = flowing * (1 - update) * (1 - candidate**2)
        at_update = flowing * (hidden - candidate) * update * (1 - update)
        at_reset = at_candidate * carried * reset * (1 - reset)
        gates = np.concatenate((at_update, at_reset, at_candidate), axis=1)
        inner = np.concatenate((at_update, at_reset, at_candidate * reset), axis=1)
        recurrent += inner @ hidden.transpose(0, 2, 1)
        for side, column in ((0, codes[step]), (1, codes[back])):
            table[side] += gates[side] @ (column[:, None] == every).astype(np.float32)
        flowing = flowing * update + net.recurrent.transpose(0, 2, 1) @ inner
    return [table, recurrent, output, bias]


def train(examples: list[tuple[str, bytes]], seed: int = 7) -> Network | None:
    """Fit a network to (language, excerpt) pairs; None without any. Languages are drawn equally often."""
    by_language: dict[str, list[bytes]] = {}
    for language, excerpt in examples:
        if excerpt:
            by_language.setdefault(language, []).append(excerpt)
    if not by_language:
        return None
    languages = sorted(by_language)
    rng = np.random.default_rng(seed)
    weights = [
        rng.normal(0, 0.3, (2, 3 * HIDDEN, 256)),
        rng.normal(0, HIDDEN**-0.5, (2, 3 * HIDDEN, HIDDEN)),
        rng.normal(0, 0.3, (len(languages), 2 * HIDDEN)),
        np.zeros((len(languages), 1)),
    ]
    net = Network(languages, *(w.astype(np.float32) for w in weights))
    parts = [net.table, net.recurrent, net.output, net.bias]
    mean, spread = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, TRAIN_STEPS + 1):
        wanted = rng.integers(len(languages), size=TRAIN_BATCH)
        codes = np.zeros((TRAIN_SEGMENT, TRAIN_BATCH), dtype=np.uint8)
        for lane, language in enumerate(wanted):
            pool = by_language[languages[language]]
            excerpt = pool[rng.integers(len(pool))]
            first = rng.integers(max(1, len(excerpt) - TRAIN_SEGMENT + 1))
            piece = excerpt[first : first + TRAIN_SEGMENT]
            codes[: len(piece), lane] = np.frombuffer(piece, dtype=np.uint8)
        rate = LEARNING_RATE * (1 - step / (TRAIN_STEPS + 1))
        for part, gradient, m, s in zip(parts, gradients(net, codes, wanted), mean, spread):
            m += 0.1 * (gradient - m)
            s += 0.01 * (gradient**2 - s)
            part -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-7)
    return net


def document_probabilities(net: Network, texts: list[bytes]) -> np.ndarray:
    """Mean probability of each language over all bytes of each non-empty text (texts x languages)."""
    sizes = np.array([len(t) for t in texts])
    segments = -(-sizes // SEGMENT)
    padded = np.zeros(int(segments.sum()) * SEGMENT, dtype=np.uint8)
    firsts = np.concatenate(([0], np.cumsum(segments)[:-1]))
    for first, text in zip(firsts.tolist(), texts):
        padded[first * SEGMENT : first * SEGMENT + len(text)] = np.frombuffer(text, dtype=np.uint8)
    lanes = padded.reshape(-1, SEGMENT)
    filled = np.full(len(lanes), SEGMENT)
    filled[firsts + segments - 1] = sizes - (segments - 1) * SEGMENT
    sums = np.empty((len(lanes), len(net.languages)), dtype=np.float64)
    steps = np.arange(SEGMENT)[:, None]
    for k in range(0, len(lanes), LANES):
        codes = np.ascontiguousarray(lanes[k : k + LANES].T)
        labels = label_bytes(net, read(net, codes))
        sums[k : k + LANES] = np.einsum("tcb,tb->bc", labels, (steps < filled[k : k + LANES]).astype(np.float32))
    return np.add.reduceat(sums, firsts, axis=0) / sizes[:, None]


def training_excerpts(labelled: DataFrame, doc_id: str, text: str, lang: str) -> list[tuple[str, bytes]]:
    """Excerpts spread over the texts of the documents with the smallest id hashes of each language."""
    size = F.greatest(F.length(text) - F.lit(2 * TRAIN_SEGMENT), F.lit(0))
    parts = [
        F.substring(F.col(text), (1 + size * k / (EXCERPTS - 1)).cast("int"), F.lit(2 * TRAIN_SEGMENT))
        for k in range(EXCERPTS)
    ]
    part = F.pmod(F.xxhash64("order", "parts"), F.lit(SAMPLE_PARTS))
    within_part = Window.partitionBy("lang", "part").orderBy("order", "parts")
    overall = Window.partitionBy("lang").orderBy("order", "parts")
    sample = (
        labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
        .select(F.col(lang).alias("lang"), F.xxhash64(doc_id).alias("order"), F.array(*parts).alias("parts"))
        .withColumn("part", part)
        .withColumn("rank", F.row_number().over(within_part))
        .where(F.col("rank") <= SAMPLE_PER_LANGUAGE)
        .withColumn("rank", F.row_number().over(overall))
        .where(F.col("rank") <= SAMPLE_PER_LANGUAGE)
        .orderBy("lang", "rank")
    )
    return [(row.lang, part.encode()) for row in sample.collect() for part in row.parts]


def identify_language(
    docs: DataFrame,
    labelled: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    keep: list[str] | None = None,
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the mean probability of that language over the whole text.

    Languages are the non-null ``lang`` values of ``labelled``. A NULL text, a text
    without letters, or any text when nothing is labelled, is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train(training_excerpts(labelled, doc_id, text, lang)))

    def start() -> TextFunction:
        net = shared.value

        def identify(texts: list[bytes | None]) -> dict[str, list]:
            names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
            lettered = [k for k, t in enumerate(texts) if t and any(map(str.isalpha, t.decode()))]
            if net and lettered:
                found = document_probabilities(net, [texts[k] for k in lettered])
                for k, row in zip(lettered, found):
                    best = int(row.argmax())
                    names[k], scores[k] = net.languages[best], min(1.0, float(row[best]))
            return {"lang_pred": names, "score": scores}

        return identify

    return annotate(docs, text, "lang_pred string, score double", start, keep)
