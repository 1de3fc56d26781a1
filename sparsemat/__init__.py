"""Sparse integer matrices on Spark.

Matrices are held in coordinate form: one row per entry ``(i, j, v)``, with
1-based indices and absent cells read as zero. The package reads them from a
typed store (``cells`` + ``matrices``) or from tab-separated text files,
validates and canonicalises them, reshapes them into sparse vectors, blocks
or dense rows, and multiplies them exactly with five interchangeable
strategies. Every operator is a lazy DataFrame transformation built from
Spark SQL built-ins; nothing is collected to the driver.
"""

from sparsemat.types import DEC

__all__ = ["DEC"]
