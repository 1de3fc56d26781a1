"""Column expressions: strict parsing of text entries, matrix names, rendering, seeded values."""
