"""Applying a Python function to whole texts, in batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparsemat.session import fresh_dir

# Bytes of text handed to a function at once; a longer text comes alone.
SLICE_BYTES = 4 << 20

TextFunction = Callable[[list[bytes | None]], dict[str, Sequence]]


def text_slices(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Cut a batch into runs of rows holding about ``SLICE_BYTES`` of text, each with its texts as UTF-8."""
    values = batch.column(column).cast(pa.large_binary())
    sizes = np.asarray(pc.fill_null(pc.binary_length(values), 0), dtype=np.int64)
    pieces = np.cumsum(sizes) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(pieces)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start), values.slice(start, end - start).to_pylist()


def annotate(
    df: DataFrame,
    text: str,
    fields: str,
    start: Callable[[], TextFunction],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Append columns computed from whole texts.

    ``start`` runs once per task and returns a function from a list of UTF-8
    texts (None for NULL) to one list per column of ``fields`` (a DDL string).
    ``keep`` names the input columns to return (all by default); an input
    column with the name of a computed one, in either case, is replaced.
    """
    added = StructType.fromDDL(fields)
    names = {name.lower() for name in added.names}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in names]
    source = df.select(*dict.fromkeys([*kept, text]))
    schema = StructType([source.schema[c] for c in kept] + added.fields)
    types = to_arrow_schema(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for batch in batches:
            for part, texts in text_slices(batch, text):
                found = function(texts)
                arrays = [part.column(c) for c in kept]
                arrays += [pa.array(found[f.name], type=f.type) for f in types]
                yield pa.RecordBatch.from_arrays(arrays, names=[*kept, *added.names])

    return source.mapInArrow(run, schema)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a result to the shared folder and read it back, so that later steps survive lost executors."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Results that a job writes between its steps and deletes once later ones have replaced them."""

    def __init__(self, spark: SparkSession):
        self._spark, self._folders = spark, {}

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write a result to a new folder and read it back."""
        path = self._folders[name] = fresh_dir(self._spark, name)
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete results that nothing reads any longer."""
        for name in names:
            folder = self._spark._jvm.org.apache.hadoop.fs.Path(self._folders.pop(name))
            folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(folder, True)
