"""Column types shared by the whole package."""

from pyspark.sql import types as T

# Exact type for products and their sums: 64-bit operands up to 2^40 give
# products beyond 64 bits, so every product is computed as DECIMAL(38,0).
DEC = T.DecimalType(38, 0)
