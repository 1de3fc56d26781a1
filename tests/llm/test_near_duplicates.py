import random

import xxhash

from sparsemat.llm import simhash
from sparsemat.llm.components import components


def plain_fingerprint(text):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).encode().split()
    if not words:
        return 0
    size = min(4, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[k : k + size]), 42) for k in range(len(words) - size + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values, max_bits):
    low = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for a in range(len(values)):
            for b in range(a):
                if (values[a] ^ values[b]).bit_count() <= max_bits and low[a] != low[b]:
                    low[a] = low[b] = min(low[a], low[b])
                    changed = True
    return low


def close_values(rng, count):
    """Clusters of 64-bit values a few bits apart, some of them chained."""
    values = []
    while len(values) < count:
        value = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 12)):
            values.append(value)
            for bit in rng.sample(range(64), rng.randrange(0, 7)):
                value ^= 1 << bit
    return sorted(set(values))


def signed(value):
    return value - (1 << 64) if value >> 63 else value


def test_links_join_exactly_the_close_fingerprints(spark):
    values = close_values(random.Random(3), 500)
    prints = spark.createDataFrame([(signed(v),) for v in values], "print long")
    expected = plain_components(values, 4)
    for chunk in (8192, 3):  # also with every group larger than a chunk
        roots = {r.node: r.root for r in components(simhash.close_pairs(prints, 4, chunk)).collect()}
        groups = {}
        for value, low in zip(values, expected):
            groups.setdefault(low, set()).add(roots.get(signed(value), signed(value)))
        assert all(len(g) == 1 for g in groups.values())
        assert len(set.union(*groups.values())) == len(groups)


def test_chunks_of_a_large_anchor_meet_whatever_the_batch_size(spark):
    # One anchor's fingerprints come in batches much larger than a chunk, and another anchor follows.
    rng = random.Random(8)
    firsts = [rng.getrandbits(60) for _ in range(100)]
    prints = [*firsts, *(value ^ 1 for value in firsts)]
    groups = spark.createDataFrame([(1, v) for v in prints] + [(2, 0)], "anchor long, print long").coalesce(1)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, 90)
    try:
        chunks = simhash.link_groups(groups, 4, 3).where("chunk is not null").groupBy("anchor", "chunk").count().collect()
    finally:
        spark.conf.set(size, before)
    assert sum(c["count"] for c in chunks) == len(prints) and max(c["count"] for c in chunks) <= 3


def test_fingerprints_and_components_of_texts(documents, odd_texts):
    rng = random.Random(5)
    texts = list(odd_texts)
    for _ in range(25):
        words = [rng.choice("Alpha beta gamma delta epsilon zeta eta theta".split()) + str(rng.randrange(40)) for _ in range(150)]
        texts.append(" ".join(words))
        words[rng.randrange(150)] = "changed"
        texts.append("\n".join(words))
    rows = {r.doc_id: r for r in simhash.near_duplicates(documents(texts)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [rows[k].fingerprint for k in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [rows[k].component_id for k in range(len(texts))] == plain_components(prints, 4)


def test_no_documents(documents):
    assert simhash.near_duplicates(documents([])).count() == 0


def test_long_chain_is_one_component(spark):
    order = random.Random(1).sample(range(300), 300)
    edges = spark.createDataFrame(list(zip(order, order[1:])), "x long, y long")
    found = components(edges).collect()
    assert {r.node for r in found} == set(range(1, 300)) and {r.root for r in found} == {0}
