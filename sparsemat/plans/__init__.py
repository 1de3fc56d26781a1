"""Whole jobs over the project's tables; each ``*(spark, data_dir)`` function runs one over a table folder."""
