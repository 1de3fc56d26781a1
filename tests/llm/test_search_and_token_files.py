import math
import os
import random
import re
import struct
import zlib
from collections import Counter

import pytest
import sentencepiece
import zstandard
from tokenizers import Tokenizer

from sparsemat.llm import ranked_search, token_alignment, token_files
from sparsemat.llm.ranked_search import search, share_terms
from sparsemat.llm.token_alignment import add_pair_counts, align_documents
from sparsemat.llm.token_files import read_token_files, write_token_files
from sparsemat.session import fresh_dir

SCRIPTS = ["the", "token", "Naïve", "漢字かな", "😀👍🏽", "don't", "é", "̸=", "x;\r\n", "\x1c!", " ", "　", "Ünï", "<|endoftext|>"]
SPACES = [" ", " ", " ", "  ", "\n", "\n\n ", "\t", "\r\n", "", " ", "\x85"]


def mixed_texts(count, seed):
    """Random texts of many scripts with all kinds of white space, made up for the test."""
    rng = random.Random(seed)
    piece = lambda: rng.choice(SCRIPTS) if rng.random() < 0.5 else "".join(rng.choices("abcdeé .,;3", k=rng.randrange(1, 9)))
    return ["".join(piece() + rng.choice(SPACES) for _ in range(rng.randrange(1, 40))) for _ in range(count)]


def plain_search(texts, queries, top):
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    docs = [Counter(terms(t)) for t in texts]
    n_docs, total = sum(1 for d in docs if d), sum(sum(d.values()) for d in docs)
    rows = []
    for item, query in enumerate(queries):
        scores = []
        for k, doc in enumerate(docs):
            score = 0
            for term in terms(query):
                if tf := doc[term]:
                    df = sum(1 for d in docs if term in d)
                    m = 75 + 25 * sum(doc.values()) * n_docs // total
                    score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 12 * m))
            if score:
                scores.append((-score, k))
        rows += [(item, rank, k, -score) for rank, (score, k) in enumerate(sorted(scores)[:top], 1)]
    return rows


@pytest.mark.parametrize("query_bytes, held", [(1 << 20, 400_000), (300, 5)])
def test_search_ranks_like_scoring_every_pair(spark, documents, odd_texts, monkeypatch, query_bytes, held):
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", query_bytes)
    monkeypatch.setattr(ranked_search, "HELD_CANDIDATES", held)
    rng = random.Random(5)
    line = lambda k: " ".join(rng.choice(["The", "of", "ünd", "a-b", "x1", "漢字", "rare%d" % rng.randrange(40)]) for _ in range(k))
    texts = odd_texts + [line(rng.randrange(1, 60)) for _ in range(150)] * 2
    queries = [line(12) for _ in range(30)] + [None, "", "the THE the", "nowhere"]
    items = spark.createDataFrame(list(enumerate(queries)), "item_id int, text string")
    found = search(documents(texts).repartition(5), items, top=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in found.collect()) == plain_search(texts, queries, 7)


def test_search_without_documents_or_queries(spark, documents):
    items = spark.createDataFrame([(1, "some words")], "item_id int, text string")
    assert search(documents([]), items).count() == 0
    assert search(documents(["some words"]), items.where("item_id > 1")).count() == 0
    same = spark.createDataFrame([(None, "a b"), (None, "a"), (3, "b a")], "doc_id int, text string")
    assert [r.doc_id for r in search(same, items.withColumn("text", items.item_id.cast("string"))).collect()] == []
    named = search(same, spark.createDataFrame([(1, "b"), (1, "b")], "item_id int, text string"))
    assert sorted((r["rank"], r.doc_id or 0) for r in named.collect()) == [(1, 3), (1, 3), (2, 0), (2, 0)]


def test_shared_terms_are_added_once():
    queries = [Counter(q) for q in ([1, 2, 3, 4], [1, 2, 3, 5], [1, 2, 3, 3], [7])]
    graph = share_terms(queries)

    def spread(part):
        if part < len(graph.singles):
            return Counter(dict([graph.singles[part]]))
        return sum(map(spread, graph.joined[part - len(graph.singles)]), Counter())

    assert [sum(map(spread, parts), Counter()) for parts in graph.queries] == queries
    assert len(graph.joined) == 2  # 1 with 2, and both with 3
    assert sum(map(len, graph.queries)) == 2 + 2 + 2 + 1


def plain_alignment(texts):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = token_alignment.byte_letters()
    piece = lambda k: bytes([int(second.id_to_piece(k)[3:-1], 16)]) if second.is_byte(k) else second.id_to_piece(k).replace("▁", " ").encode()
    results, holders = [], Counter()
    for text in texts:
        a = first.encode(" " + (text or "")).ids
        b = second.encode(text or "")
        a_bytes, b_bytes = [bytes(letters[c] for c in first.id_to_token(k)) for k in a], [piece(k) for k in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            results.append(([], [], "", []))
            continue
        owner_a = [k for k, t in enumerate(a_bytes) for _ in t]
        owner_b = [k for k, t in enumerate(b_bytes) for _ in t]
        links = sorted(set(zip(owner_a, owner_b)))
        groups, start = [], (0, 0)
        for k in range(1, len(owner_a) + 1):
            end = (owner_a[k], owner_b[k]) if k < len(owner_a) else (len(a), len(b))
            if end[0] > owner_a[k - 1] and end[1] > owner_b[k - 1]:
                groups.append(",".join(map(str, a[start[0] : end[0]])) + "|" + ",".join(map(str, b[start[1] : end[1]])))
                start = end
        links = [(a[i], b[j]) for i, j in links]
        holders.update(set(links))
        results.append((a, b, ";".join(groups), links))
    most = {}
    for (a, _), n in holders.items():
        most[a] = max(n, most.get(a, 0))
    return [
        (len(a), len(b), groups, len(links), sum(holders[p] == most[p[0]] for p in links), sum(holders[p] for p in links))
        for a, b, groups, links in results
    ]


def test_alignment_equals_comparing_bytes(documents, odd_texts, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_LINKS", 2000)
    texts = mixed_texts(300, 3) + odd_texts + ["with ▁ inside", "\x00 null", "tab\tand  blanks   "]
    texts += texts[:20]
    found = add_pair_counts(align_documents(documents(texts).repartition(3)))
    rows = {r.doc_id: (r.n_a, r.n_b, r.groups, r.n_links, r.n_best, r.count_sum) for r in found.collect()}
    wanted = plain_alignment(texts)
    assert [t for k, t in enumerate(texts) if rows[k] != wanted[k]] == []
    assert sum(r[0] > 0 for r in wanted) > 280
    assert {"n_words", "score"} <= set(found.columns) and add_pair_counts(align_documents(documents([]))).count() == 0


def test_token_files_give_back_what_the_tokenizer_says(spark, documents, odd_texts, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_BYTES", 3000)
    texts = mixed_texts(300, 4) + odd_texts
    path = fresh_dir(spark, "test-token-files")
    write_token_files(documents(texts).repartition(4), path)
    rows = {r.doc_id: r for r in read_token_files(spark, path).collect()}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    start = 0
    for k, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (rows[k].start, rows[k].n_tokens) == (start, len(ids)), text
        assert bytes(rows[k].token_ids) == struct.pack(f"<{len(ids)}I", *ids)
        start += len(ids)
    some = read_token_files(spark, path, wanted=[3, 250, 99_999]).collect()
    assert sorted(some) == [rows[3], rows[250]]
    catalog = spark.read.parquet(f"{path}/catalog")
    assert catalog.count() > 3 and catalog.agg({"n_ids": "sum"}).first()[0] == start


def test_token_files_are_plain_zstandard_and_notice_damage(spark, tmp_path):
    docs = spark.createDataFrame([(5, "b"), (None, "a b"), (5, "b c"), (2, None)], "doc_id int, text string").coalesce(1)
    write_token_files(docs, str(tmp_path / "store"))
    found = read_token_files(spark, str(tmp_path / "store")).orderBy("start").collect()
    assert [(r.doc_id, r.start, r.n_tokens) for r in found] == [(None, 0, 3), (2, 3, 1), (5, 4, 2), (5, 6, 3)]
    (file,) = (tmp_path / "store" / "files").glob("part-*")
    content = file.read_bytes()
    plain = zstandard.ZstdDecompressor().stream_reader(content, read_across_frames=True).read()
    assert plain == b"".join(bytes(r.token_ids) for r in found)
    assert zlib.crc32(plain) and token_files.file_index(memoryview(content))[1] == [None, 2, 5, 5]
    with pytest.raises(ValueError):
        token_files.file_index(memoryview(content[:-1]))


def test_token_files_without_documents(spark, documents):
    path = fresh_dir(spark, "test-no-token-files")
    write_token_files(documents([]), path)
    assert read_token_files(spark, path).count() == 0 and read_token_files(spark, path, wanted=[1]).count() == 0
