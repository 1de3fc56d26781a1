import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

# Texts that every operator must survive: NULL, empty, blank, other scripts, one very long line.
ODD_TEXTS = [None, "", " \t\n", "é", "漢字 ひらがな", "😀 \u200b", "a" * 300_000, "word " * 60_000, "same text here", "same text here"]


@pytest.fixture(scope="session")
def documents(spark):
    """A table of documents from a list of texts, with ids from 0 and columns named like results."""

    def build(texts):
        names = ["doc_id", "text", "n_words", "component_id", "score"]
        kinds = [LongType(), StringType(), StringType(), StringType(), StringType()]
        schema = StructType([StructField(n, k) for n, k in zip(names, kinds)])
        return spark.createDataFrame([(k, t, "x", "y", None) for k, t in enumerate(texts)], schema)

    return build


@pytest.fixture(scope="session")
def odd_texts():
    return ODD_TEXTS
