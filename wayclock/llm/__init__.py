"""Operators that prepare a text corpus for training language models.

Each module implements one operator as DataFrame transformations. Unless documented otherwise,
an operator returns one row per input row and preserves the other input columns. Added columns
overwrite existing columns of the same name. `queries` applies them to a directory of tables.
"""
