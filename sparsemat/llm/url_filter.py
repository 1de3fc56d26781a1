"""Filtering pages by their URL: written rules first, then a classifier over words in the name.

Names such as ``freebets`` hide words. A unigram model counted from the pages'
own text splits each run of letters into its likeliest words (Viterbi), and a
multinomial naive Bayes model scores the words of host and path together. The
classifier learns from all URLs: one counts as unwanted if it names a word of a
short list, and every word seen beside those words gains weight of its own.
Word counts, splits and weights are tables, so no task holds the vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparsemat.llm.texts import written

# (host and path prefix, verdict)
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
# Words that mark a URL as an example of unwanted pages.
UNWANTED = ("adult", "ads", "bet", "bets", "casino", "pills", "poker", "porn", "spam", "tracker", "xxx")
LONGEST_WORD = 20
# Letters of one run whose contained strings are listed at once.
RUN_BLOCK = 4096
# Times that every word counts as seen besides, dealt to the two kinds of URL by their shares of all words: a word
# without evidence has no weight.
SMOOTHING = 0.1

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (lower-cased) and path of a URL; both empty for NULL or without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)\A.*?://", "")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"\A[^/?#]*", 0), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits: its host or a subdomain, and a path that starts with its path."""
    found = []
    for rule, _ in sorted(rules, key=lambda r: -len(r[0])):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def word_counts(pages: DataFrame, html: str) -> DataFrame:
    """Every word of the pages' visible text with its count; unwanted words count at least once in 10,000 words."""
    visible = F.regexp_replace(F.lower(html), r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    words = pages.select(F.explode(F.regexp_extract_all(visible, F.lit("[a-z]+"), F.lit(0))).alias("word"))
    counts = written(words.where(F.length("word") <= LONGEST_WORD).groupBy("word").count(), "page-words")
    extra = max(1, (counts.agg(F.sum("count")).first()[0] or 0) // 10_000)
    unwanted = pages.sparkSession.createDataFrame([(w, extra) for w in UNWANTED], counts.schema)
    return written(counts.unionByName(unwanted).groupBy("word").agg(F.sum("count").alias("count")), "word-counts")


def split_name(name: str, counts: Mapping[str, int], total: int) -> list[str]:
    """The likeliest words of a run of letters, given the counts of all words that it contains.

    An unknown word costs more with every letter, so known words win where they fit.
    """
    cost = {word: math.log(total / n) for word, n in counts.items()}
    unknown = math.log(total)
    best, last = [0.0], [0]
    for end in range(1, len(name) + 1):
        least, start = min(
            (best[s] + cost.get(name[s:end], unknown + 2.3 * (end - s)), s) for s in range(max(0, end - LONGEST_WORD), end)
        )
        best.append(least)
        last.append(start)
    words, end = [], len(name)
    while end:
        words.append(name[last[end] : end])
        end = last[end]
    return words[::-1]


def contained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The strings of up to ``LONGEST_WORD`` letters inside each numbered run of letters; long runs may repeat some."""
    for batch in batches:
        for number, run in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            for block in range(0, len(run), RUN_BLOCK):
                part = run[block : block + RUN_BLOCK + LONGEST_WORD - 1]
                starts = range(min(RUN_BLOCK, len(part)))
                inside = {part[s:e] for s in starts for e in range(s + 1, min(len(part), s + LONGEST_WORD) + 1)}
                columns = [pa.array([number] * len(inside), pa.int64()), pa.array(list(inside))]
                yield pa.RecordBatch.from_arrays(columns, names=["number", "word"])


def split_runs(runs: DataFrame, counts: DataFrame) -> DataFrame:
    """Words (``tokens``) of each distinct run of letters (``number``, ``run``), by its number."""
    total = counts.agg(F.sum("count")).first()[0] + 1
    known = runs.select("number", "run").mapInArrow(contained, "number long, word string").join(counts, "word")
    entries = known.groupBy("number").agg(F.collect_set(F.struct("word", "count")).alias("entries"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, found = batch.column("run"), batch.column("entries").to_pylist()
            tokens = [split_name(n, {e["word"]: e["count"] for e in own or []}, total) for n, own in zip(names.to_pylist(), found)]
            columns = [batch.column("number"), pa.array(tokens, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, names=["number", "tokens"])

    grouped = runs.join(entries, "number", "left").select("number", "run", "entries")
    return written(grouped.mapInArrow(split, "number long, tokens array<string>"), "split-names")


def word_scores(urls: DataFrame, counts: DataFrame) -> DataFrame:
    """Naive Bayes: log odds of being unwanted (``score``) of each URL (``row``, ``name``), learned from all of them."""
    letters = F.regexp_extract_all(F.translate("name", _UPPER, _LOWER), F.lit("[a-z]+"), F.lit(0))
    runs = urls.select("row", F.explode(letters).alias("run"))
    names = runs.select("run").distinct().withColumn("number", F.monotonically_increasing_id())
    names = written(names, "names")  # numbers must not change when a task runs again
    runs = written(runs.join(names, "run").select("row", "number"), "url-names")
    split = split_runs(names, counts)
    marked = split.select("number", F.arrays_overlap("tokens", F.array(*map(F.lit, UNWANTED))).alias("unwanted"))
    kinds = written(runs.join(marked, "number").groupBy("row").agg(F.max("unwanted").alias("unwanted")), "url-kinds")
    per_run = runs.join(kinds, "row").groupBy("number").agg(
        F.count_if("unwanted").alias("bad"), F.count_if(~F.col("unwanted")).alias("good")
    )
    tokens = split.select("number", F.explode("tokens").alias("token"))
    seen = tokens.join(per_run, "number").groupBy("token").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    seen = written(seen, "token-counts")
    bad, good = (n or 0 for n in seen.agg(F.sum("bad"), F.sum("good")).first())
    share = (bad + 1) / (bad + good + 2)
    odds = (F.col("bad") + SMOOTHING * share) / (F.col("good") + SMOOTHING * (1 - share))
    weights = seen.select("token", (F.log(odds) - math.log(share / (1 - share))).alias("weight"))
    run_weights = written(tokens.join(weights, "token").groupBy("number").agg(F.sum("weight").alias("weight")), "name-weights")
    unwanted = kinds.where("unwanted").count()
    base = math.log((unwanted + 1) / (urls.count() - unwanted + 1))
    sums = runs.join(run_weights, "number").groupBy("row").agg(F.sum("weight").alias("weight"))
    return urls.join(sums, "row", "left").withColumn("score", F.lit(base) + F.coalesce("weight", F.lit(0.0)))


def filter_urls(
    pages: DataFrame,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    rules: Sequence[tuple[str, str]] = RULES,
) -> DataFrame:
    """Judge every page: id, ``host``, ``path``, ``rule`` (NULL if none fits), ``score`` and ``verdict``.

    The longest fitting rule decides; without one, a URL whose words make it
    likelier unwanted than not is blocked. A URL that is NULL or has no ``://``
    has an empty host and path, no words, and is allowed. Repeated rows are judged
    alike, each on its own; URLs may be of any length.
    """
    host, path = host_and_path(F.col(url))
    parts = pages.select(F.col(page_id), host.alias("host"), path.alias("path"), F.monotonically_increasing_id().alias("row"))
    urls = written(parts.withColumn("name", F.concat_ws("/", "host", "path")), "urls")
    judged = word_scores(urls, word_counts(pages, html)).select(page_id, "host", "path", "score")
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.coalesce(*[F.when(F.col("rule") == rule, verdict) for rule, verdict in rules], F.lit(None))
    by_words = F.when((F.col("score") > 0) & (F.col("host") != ""), "block").otherwise("allow")
    return judged.withColumn("verdict", F.coalesce(by_rule, by_words))
