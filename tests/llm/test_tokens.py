import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from sparsemat.llm.byte_bpe import Codec, encode_documents, rank_path, read_ranks
from sparsemat.llm.token_counts import TOKENIZER_FILE, count_tokens

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = ["'", "'", " ", " ", "\n", "\t", *"strevlmda", "é", "5", "½", "!", "\x1c", "\xa0", "漢", "😀", "'re", "'ll", "\u0301", "\u200b", "\x85", "\U000323b0"]


@pytest.fixture(scope="module")
def mixed_texts():
    rng = random.Random(4)
    return ["".join(rng.choice(PIECES) for _ in range(rng.randrange(16))) for _ in range(30_000)]


def test_ids_equal_the_library_and_decode(mixed_texts):
    ranks = read_ranks(rank_path())
    library = tiktoken.Encoding("whole", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec = Codec(ranks)
    for text, packed in zip(mixed_texts, codec.encode(mixed_texts)):
        assert np.frombuffer(packed, "<u4").tolist() == library.encode_ordinary(text), repr(text)
        assert codec.decode(packed) == text.encode()
    packed = codec.encode(["offsets find their way"])[0]
    ends = codec.token_ends(packed)
    assert codec.decode(packed, 1, 3) == b"offsets find their way"[ends[0] : ends[2]]


def test_documents_round_trip(documents, odd_texts):
    for row in encode_documents(documents(odd_texts)).collect():
        assert bytes(row.decoded).decode() == (odd_texts[row.doc_id] or "")
    assert encode_documents(documents([])).count() == 0


def test_counts_equal_the_library(documents, odd_texts, mixed_texts):
    texts = [*odd_texts, "a<|endoftext|> b", "<|endoftext|><|endoftext|>", *mixed_texts[:3000]]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    expected = [len(e.ids) for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    rows = {r.doc_id: r for r in count_tokens(documents(texts)).collect()}
    assert [rows[k].n_tokens for k in range(len(texts))] == expected
    assert [rows[k].n_bytes for k in range(len(texts))] == [len((t or "").encode()) for t in texts]
