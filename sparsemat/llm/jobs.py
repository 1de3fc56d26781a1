"""The operators applied to whole tables of documents and pages, one job per operator.

Each job takes the session and a folder of tables and returns one row per
document or page. Digests stand for long results, so that two runs can be
compared cheaply; the operators themselves return the texts, spans and ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsemat.llm.benchmark_overlap import benchmark_overlap
from sparsemat.llm.byte_bpe import encode_documents
from sparsemat.llm.language_id import identify_language
from sparsemat.llm.license_scan import scan_licenses
from sparsemat.llm.quality import judge_quality
from sparsemat.llm.ranked_search import search
from sparsemat.llm.repeated_text import remove_repeats
from sparsemat.llm.secret_scan import scan_secrets
from sparsemat.llm.simhash import near_duplicates
from sparsemat.llm.token_alignment import add_pair_counts, align_documents
from sparsemat.llm.token_counts import count_tokens
from sparsemat.llm.token_files import read_token_files, write_token_files
from sparsemat.llm.url_filter import filter_urls
from sparsemat.session import fresh_dir
from sparsemat.sources.tables import read_table

TOKEN_LIMIT = 512


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _listed(items: str, fields: str) -> Column:
    """The fields of every struct in an array joined by colons, and the structs by commas."""
    one = lambda s: F.concat_ws(":", *[s[name].cast("string") for name in fields.split()])
    return F.concat_ws(",", F.transform(items, one))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    pages = read_table(spark, data_dir, "pages")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and name its group of near-duplicates."""
    return near_duplicates(_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure and remove the passages that occur more than once in all documents."""
    cleaned = remove_repeats(_documents(spark, data_dir))
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that hold passages of the benchmark."""
    found = benchmark_overlap(_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "hit_items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        _listed("hit_spans", "start end").alias("hit_spans"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the secrets in every document."""
    found = scan_secrets(_documents(spark, data_dir), keep=["doc_id"])
    found = found.withColumn("base", F.filter("secrets", lambda s: s["kind"] != "novel"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
        for kind in ("assign", "access", "hex")
    ]
    base = F.sha2(_listed("base", "kind start end"), 256).alias("base_sha256")
    return found.select("doc_id", *counts, base, _listed("secrets", "kind start end").alias("spans"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document to token ids and decode them again."""
    encoded = encode_documents(_documents(spark, data_dir), keep=["doc_id"])
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens of every document and flag those over the limit."""
    counted = count_tokens(_documents(spark, data_dir), keep=["doc_id"])
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the license notices in every document: names, and name, coverage, start and end of each place."""
    found = scan_licenses(_documents(spark, data_dir), keep=["doc_id"])
    return found.select(
        "doc_id",
        F.size("licenses").cast("long").alias("n_notices"),
        F.concat_ws(",", F.array_sort(F.array_distinct(F.col("licenses.name")))).alias("names"),
        _listed("licenses", "name coverage start end").alias("places"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document; a fifth of the documents is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = identify_language(docs.select("doc_id", "text"), docs.where(~held_out), keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document and decide whether it is good enough to train on."""
    trusted = read_table(spark, data_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")
    return judge_quality(_documents(spark, data_dir), trusted, keep=["doc_id"])


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents that match each benchmark item best."""
    return search(_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the tokens of two tokenizers in every document and compare the links with the whole collection's."""
    aligned = align_documents(_documents(spark, data_dir), keep=["doc_id"])
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    counted = add_pair_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of every document to binary files and describe what the files hold."""
    path = fresh_dir(spark, "token-files")
    write_token_files(_documents(spark, data_dir), path)
    found = read_token_files(spark, path)
    return found.select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
