"""Random operands: validate generation requests, lay out grids, generate and store matrices.

A request names a side, a name, a shape and a seed. Its location is the
conventional operand name; a later valid request for the same location
replaces earlier ones. Values depend only on the seed and the coordinates
(:mod:`sparsemat.functions.random`), so the same request gives the same
matrix however the work is split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsemat.functions.names import operand_location
from sparsemat.functions.random import seeded_value
from sparsemat.functions.text import ascii_trim, format_entry
from sparsemat.operators.cells import index_grid
from sparsemat.operators.joins import lookup_join
from sparsemat.session import fresh_dir
from sparsemat.sources.tables import read_table
from sparsemat.sources.versions import finish_version, new_version, write_text_folders


def check_specs(specs: DataFrame) -> DataFrame:
    """One row per spec: status (side, shape, seed or ok), location and the spec kept for that location."""
    side = F.upper(ascii_trim(F.col("side")))
    status = (
        F.when(~side.isin("L", "R"), F.lit("side"))
        .when((F.col("n_rows") < 1) | (F.col("n_cols") < 1), F.lit("shape"))
        .when(F.col("seed").isNull(), F.lit("seed"))
        .otherwise(F.lit("ok"))
    )
    ok = F.col("status") == "ok"
    checked = specs.select(
        "spec_id", "side", "name", "n_rows", "n_cols", "seed", "requested_at",
        status.alias("status"),
        side.alias("_side"),
    ).withColumn(
        "location",
        F.when(ok, operand_location(F.col("_side"), F.col("name"), F.col("n_rows"), F.col("n_cols"))),
    )
    kept = (
        checked.where(ok)
        .groupBy("location")
        .agg(F.max_by("spec_id", F.struct("requested_at", "spec_id")).alias("kept_spec_id"))
    )
    return lookup_join(checked, kept, "location", "left").select(
        "spec_id", "status", "location", "kept_spec_id", F.col("_side").alias("side_norm"), "name", "n_rows",
        "n_cols", "seed",
    )


def counted_specs(specs: DataFrame) -> DataFrame:
    """Valid specs that are the latest for their location."""
    checked = check_specs(specs)
    return checked.where((F.col("status") == "ok") & (F.col("spec_id") == F.col("kept_spec_id")))


def validate_gen_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every generation request and find which one each location will finally hold."""
    return check_specs(read_table(spark, data_dir, "gen_specs")).select("spec_id", "status", "location", "kept_spec_id")


def spec_grid(specs: DataFrame) -> DataFrame:
    """Every coordinate of each counted spec with value 0: ``(spec_id, i, j, v)``."""
    counted = counted_specs(specs).select("spec_id", "n_rows", "n_cols")
    return index_grid(counted, ["spec_id"]).withColumn("v", F.lit(0).cast("bigint"))


def index_grid_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zero grid of every counted generation request."""
    return spec_grid(read_table(spark, data_dir, "gen_specs"))


def generated_cells(specs: DataFrame) -> DataFrame:
    """Random non-zero cells of every counted spec: ``(spec_id, location, i, j, v)``."""
    counted = counted_specs(specs).select("spec_id", "location", "seed", "n_rows", "n_cols")
    grid = index_grid(counted, ["spec_id", "location", "seed"])
    cells = grid.select("spec_id", "location", "i", "j", seeded_value(F.col("seed"), F.col("i"), F.col("j")).alias("v"))
    return cells.where(F.col("v") != 0)


def generate(specs: DataFrame, out_dir: str) -> DataFrame:
    """Generate every counted spec and store it.

    A run writes a new version under ``out_dir``: ``refused`` (bad specs with
    their reason), the typed ``cells``, ``matrices/<location>`` as
    ``i<TAB>j<TAB>v`` part files, and ``registry`` (name, side and shape of each
    generated location). Returns the cells read back from what was written.
    """
    spark = specs.sparkSession
    version = new_version(out_dir)
    checked = check_specs(specs)
    refused = checked.where(F.col("status") != "ok").select("spec_id", F.col("status").alias("reason"))
    refused.write.parquet(f"{version}/refused")
    cells = generated_cells(specs)
    cells.write.parquet(f"{version}/cells")
    cells = spark.read.schema(cells.schema).parquet(f"{version}/cells")
    lines = cells.select(F.col("location").alias("target"), format_entry(F.col("i"), F.col("j"), F.col("v")).alias("value"))
    write_text_folders(lines, f"{version}/matrices")
    counted = checked.where((F.col("status") == "ok") & (F.col("spec_id") == F.col("kept_spec_id")))
    counted.select(
        "spec_id", "location", F.col("side_norm").alias("side"), "name", "n_rows", "n_cols", "seed"
    ).write.parquet(f"{version}/registry")
    finish_version(spark, version)
    return cells


def generate_matrices(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Generate every requested random operand, by default under a fresh folder of the shared root."""
    return generate(read_table(spark, data_dir, "gen_specs"), out_dir or fresh_dir(spark, "generated"))
