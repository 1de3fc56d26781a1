"""Sources: the typed matrix store, the text file store, and text COO files."""
