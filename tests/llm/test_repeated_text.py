import random

import pytest

from sparsemat.llm.repeated_text import remove_repeats


def plain_kept(texts, length):
    bodies = [(t or "").encode() for t in texts]
    seen = {}
    for body in bodies:
        for k in range(len(body) - length + 1):
            seen[body[k : k + length]] = seen.get(body[k : k + length], 0) + 1
    kept = []
    for body in bodies:
        gone = bytearray(len(body))
        for k in range(len(body) - length + 1):
            if seen[body[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        kept.append((bytes(b for b, g in zip(body, gone) if not g), len(bytes(gone).replace(b"\0", b" ").split())))
    return kept


def shared_texts(rng):
    """Random texts that share passages, copies with edits, periodic text and self-repeats."""
    word = lambda: "".join(rng.choice("abcé") for _ in range(rng.randrange(1, 7)))
    passages = [" ".join(word() for _ in range(rng.randrange(5, 60))) for _ in range(12)]
    texts = ["ab" * 150, "xab" * 60 + "ab" * 40, None, "", "a" * 500, "a" * 45]
    for _ in range(60):
        parts = [rng.choice(passages) if rng.random() < 0.5 else " ".join(word() for _ in range(20)) for _ in range(4)]
        text = "|".join(parts)
        texts += [text] * rng.choice((1, 1, 1, 3))
        at = rng.randrange(len(text))
        texts.append(text[:at] + "Z" + text[at:])
    return texts


@pytest.mark.parametrize("length, max_pieces", [(40, 20_000), (90, 20_000), (60, 3)])
def test_same_as_comparing_all_strings(documents, length, max_pieces):
    texts = shared_texts(random.Random(length))
    rows = {r.doc_id: r for r in remove_repeats(documents(texts), length=length, max_pieces=max_pieces).collect()}
    for k, (kept, spans) in enumerate(plain_kept(texts, length)):
        assert (bytes(rows[k].kept), len(rows[k].removed)) == (kept, spans), texts[k]
        assert rows[k].n_bytes == len((texts[k] or "").encode())


def test_odd_texts_and_no_documents(documents, odd_texts):
    rows = {r.doc_id: r for r in remove_repeats(documents(odd_texts)).collect()}
    assert len(rows[6].kept) == len(rows[7].kept) == 0  # one letter, and one word, over and over
    assert bytes(rows[8].kept) == b"same text here"  # shorter than the length judged
    assert remove_repeats(documents([])).count() == 0


def test_repeated_and_missing_ids_are_documents_of_their_own(spark):
    passage = " ".join(f"word{k}" for k in range(100))
    rows = [(1, "a " + passage), (1, "only once " * 3), (None, passage + " b"), (None, None)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id int, text string"))
    assert found.schema["doc_id"].dataType.typeName() == "integer"
    kept = sorted((r.doc_id or 0, bytes(r.kept)) for r in found.collect())
    assert kept == [(0, b""), (0, b" b"), (1, b"a "), (1, b"only once " * 3)]
