"""Turning raw documents into token ids, stage by stage.

Each stage takes the documents that the stage before kept and returns those that
it keeps, with the same columns; the last one returns token ids. ``run`` writes
every stage's result to the shared folder, so a lost executor or a restarted
stage never repeats the stages before it.

Every row is a document of its own, also where ids repeat or are NULL, and columns
beyond ``doc_id``, ``text`` and ``lang`` pass through unread, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsemat.llm.benchmark_overlap import benchmark_overlap
from sparsemat.llm.byte_bpe import encode_documents
from sparsemat.llm.language_id import UNKNOWN, identify_language
from sparsemat.llm.secret_scan import scan_secrets
from sparsemat.llm.simhash import near_duplicates
from sparsemat.llm.texts import written
from sparsemat.sources.tables import read_table

# Mean probability below which a document counts as written in no known language.
MIN_LANGUAGE_SCORE = 0.5
MASK = "[secret]"


def _folded(docs: DataFrame) -> DataFrame:
    """The text beside all other columns in one, so that none clashes with a result."""
    return docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("others"))


def _unfolded(found: DataFrame, docs: DataFrame) -> DataFrame:
    return found.select([F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without text in a known language."""
    judged = identify_language(_folded(docs), docs)
    return _unfolded(judged.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates; one without an id comes last."""
    row = F.monotonically_increasing_id().alias("row")
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row)
    rows = written(docs.select(key.alias("key"), F.struct("*").alias("document")), "numbered-documents")
    groups = near_duplicates(rows.select("key", "document.text"), "key")
    kept = groups.where("key.row = component_id.row").select(F.col("key.row").alias("kept"))
    return rows.join(kept, F.col("key.row") == F.col("kept"), "left_semi").select("document.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = benchmark_overlap(_folded(docs), read_table(spark, data_dir, "benchmark"))
    return _unfolded(found.where("n_hit = 0"), docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret by a mask and bring the character count up to date."""
    masked = _unfolded(scan_secrets(_folded(docs), mask=MASK), docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to the same text."""
    encoded = encode_documents(docs.select("doc_id", "text"))
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select(
        "doc_id", "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), same.alias("round_trip")
    )


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret masking", mask_secrets),
    ("byte-level encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
