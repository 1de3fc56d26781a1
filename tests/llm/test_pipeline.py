import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, N_Hit string, row string"


def sentence(rng, letters, words=60):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randrange(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents in two made-up languages, with copies, missing and repeated ids and columns named like results."""
    rng = random.Random(5)
    rows = [(k, sentence(rng, "abcde" if k % 2 else "vwxyz"), "ab" if k % 2 else "yz") for k in range(100)]
    leak = sentence(rng, "abcde", 12)
    rows += [
        (7, rows[7][1], "ab"),  # a repeated row
        (8, sentence(rng, "vwxyz"), "yz"),  # a repeated id
        (None, sentence(rng, "abcde"), None),
        (None, rows[9][1], "ab"),  # a copy without an id
        (200, f"{sentence(rng, 'abcde')} {leak}", "ab"),
        (201, f"{sentence(rng, 'vwxyz')} token = madeup123", "yz"),  # a credential made up for the test
        (202, None, None),
        (203, "", "ab"),
    ]
    root = str(tmp_path_factory.mktemp("tables"))
    table = [(i, t, g, None, len(t or ""), "mine", "mine", "mine") for i, t, g in rows]
    spark.createDataFrame(table, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([("q", leak), (None, None)], "item_id string, text string").write.parquet(
        f"{root}/benchmark.parquet"
    )
    return root


def test_each_stage_keeps_clean_documents_and_their_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, folder), "stage")
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        assert docs.where("score != 'mine' or N_Hit != 'mine' or row != 'mine'").isEmpty()
        ids.append(sorted((-1 if r.doc_id is None else r.doc_id) for r in docs.select("doc_id").collect()))
    known, distinct, clean, masked = ids
    assert known == sorted([*range(100), 7, 8, -1, -1, 200, 201])
    assert distinct == sorted([*range(100), 8, -1, 200, 201])
    assert clean == masked == sorted([*range(100), 8, -1, 201])
    (row,) = docs.where("doc_id = 201").collect()
    assert row.text.endswith(" [secret]") and row.n_chars == len(row.text)


def test_last_stage_and_no_documents(spark, folder, tmp_path):
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.count() == 103 and tokens.where("not round_trip").isEmpty()
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
