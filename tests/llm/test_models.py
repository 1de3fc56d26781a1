import random

import numpy as np
from pyspark.sql import functions as F

from sparsemat.llm import language_id, quality, url_filter

VOWELS = {"xx": "aeo", "yy": "iuy"}


def invented(rng, language, words=60):
    return " ".join("".join(rng.choice("bdklmn") + rng.choice(VOWELS[language]) for _ in range(3)) for _ in range(words))


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    shapes = ((2, 9, 256), (2, 9, 3), (2, 6), (2, 1))
    net = language_id.Network(["a", "b"], *(rng.normal(0, 0.5, s) for s in shapes))
    codes, wanted = rng.integers(0, 4, (5, 7)), rng.integers(0, 2, 7)

    def loss():
        labels = language_id.label_bytes(net, language_id.read(net, codes).astype(float))
        return -np.log(labels[:, wanted, np.arange(7)]).mean()

    parts = (net.table, net.recurrent, net.output, net.bias)
    for part, gradient in zip(parts, language_id.gradients(net, codes, wanted)):
        for at in np.argsort(-np.abs(gradient).ravel())[:4]:
            place = np.unravel_index(at, part.shape)
            kept = part[place]
            part[place] = kept + 1e-2
            above = loss()
            part[place] = kept - 1e-2
            slope = (above - loss()) / 2e-2
            part[place] = kept
            assert abs(slope - gradient[place]) < 0.02 * abs(slope) + 1e-4


def test_held_out_languages(documents, odd_texts):
    rng = random.Random(6)
    languages = [rng.choice("xy") * 2 for _ in range(200)]
    docs = documents([*(invented(rng, l) for l in languages), *odd_texts, "12 34 !"])
    known = F.when(F.col("doc_id") < 200, F.element_at(F.array(*map(F.lit, languages)), (F.col("doc_id") % 200 + 1).cast("int")))
    labelled = docs.withColumn("lang", known).where("doc_id < 120")
    rows = {r.doc_id: r for r in language_id.identify_language(docs, labelled).collect()}
    assert np.mean([rows[k].lang_pred == languages[k] for k in range(120, 200)]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows.values())
    assert [rows[k].lang_pred for k in (200, 201, 202, 210)] == ["und"] * 4
    nothing = language_id.identify_language(docs, labelled.where("lang is null")).select("lang_pred").distinct()
    assert [r.lang_pred for r in nothing.collect()] == ["und"]


def plain_statistics(text):
    words = (text or "").encode().split()
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    inside = {k + s for k, w in enumerate(windows) for s in range(3) if windows.count(w) > 1}
    lines = [l for l in (text or "").split("\n") if l.encode().split()]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(len(w.decode()) for w in words), symbols, len(lines) - len(set(lines)), len(inside)


def test_text_statistics(documents, odd_texts):
    rng = random.Random(8)
    texts = [t for t in odd_texts if not t or len(t) < 1000]
    texts += ["".join(rng.choice(["a", "b", "é", " ", " ", "\n", "\xa0", "#", "|"]) for _ in range(rng.randrange(300))) for _ in range(60)]
    docs = documents(texts)
    for row in quality.judge_quality(docs, docs.limit(0)).collect():
        found = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert found == plain_statistics(texts[row.doc_id])
        failed = row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words
        assert row.base_failed == failed and row.kept == (not failed)


def test_trusted_text_scores_higher(documents):
    rng = random.Random(9)
    clean = [invented(rng, "xx", 200) for _ in range(150)]
    noisy = [invented(rng, "xx", 200).replace(" ", "## ") for _ in range(50)]
    docs = documents(clean + noisy)
    rows = {r.doc_id: r for r in quality.judge_quality(docs, docs.where("doc_id < 75")).collect()}
    assert min(rows[k].score for k in range(75, 150)) > max(rows[k].score for k in range(150, 200))


def test_urls(spark):
    urls = [
        ("http://WWW.Example.com/en/a?b#c", "www.example.com", "/en/a", "www.example.com/en/", "allow"),
        ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("x://a.net/es/1://b", "a.net", "/es/1://b", "net/es/", "block"),
        ("http://a.com", "a.com", "", None, "allow"),
        ("http://a.org?u=/x", "a.org", "", None, "allow"),
        ("no scheme", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
    ]
    spam = [f"http://{w}.org/{k}" for k in range(30) for w in ("freebets", "free-bets", *["quietgarden"] * 5)]
    rows = [(k, u) for k, u in enumerate([u[0] for u in urls] + spam + ["http://free.org/", "http://garden.org/"])]
    html = "<p>free quiet garden bets</p><script>var hidden</script>"
    pages = spark.createDataFrame([(k, u, html, "x") for k, u in rows], "page_id long, url string, html string, score string")
    found = {r.page_id: r for r in url_filter.filter_urls(pages).collect()}
    for k, (_, host, path, rule, verdict) in enumerate(urls):
        assert (found[k].host, found[k].path, found[k].rule, found[k].verdict) == (host, path, rule, verdict)
    by_url = {u: found[k].verdict for k, u in rows}
    assert by_url["http://freebets.org/3"] == by_url["http://free-bets.org/3"] == "block"
    assert by_url["http://quietgarden.org/3"] == by_url["http://garden.org/"] == "allow"
    assert by_url["http://free.org/"] == "block"  # learned from its company
    assert url_filter.filter_urls(pages.limit(0)).count() == 0


def test_rare_words_count_in_urls(spark):
    # "zorvex" is one word in 150,000 of the pages' text, and "qumble" stands in URLs only.
    rows = [(k, f"http://{name}.org/", "<p>" + "quiet garden " * 75_000 + "zorvex</p>" if k == 0 else "") for k, name in enumerate(
        ["zorvexgarden", "qumble", *["qumble-casino"] * 8, *["garden", "quiet"] * 10]
    )]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.word for r in url_filter.word_counts(pages, "html").collect()} >= {"zorvex", "quiet", "garden"}
    found = {r.page_id: r.verdict for r in url_filter.filter_urls(pages).collect()}
    assert (found[0], found[1], found[2], found[10]) == ("allow", "block", "block", "allow")


def test_urls_with_very_long_names(spark):
    """One run of letters may be as long as a URL gets; its words still count."""
    names = ["casino" * 20_000, "garden" * 3, "x" * 100_000]
    rows = [(k, f"http://a.org/{name}", "<p>garden and casino</p>") for k, name in enumerate(names)]
    found = url_filter.filter_urls(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r.page_id: len(r.path) for r in found} == {k: len(name) + 1 for k, name in enumerate(names)}
    assert {r.page_id: r.verdict for r in found}[0] == "block"
