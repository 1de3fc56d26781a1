"""Preparing training text for language models: filtering, de-duplication, scanning and tokenizing.

Every operator takes a DataFrame and the names of its id and text columns,
reads no other column, and returns one row per document (or per finding).
Whole texts are always processed, and a NULL text counts as an empty one unless
an operator says otherwise. ``jobs`` applies the operators to a folder of tables.
"""
