"""Operators that turn a raw text corpus into training data for language models.

Each operator takes and returns DataFrames. Documents must have `doc_id` and `text` columns. Unless
documented otherwise, null text is treated as empty, each input row produces one output row, other
columns pass through, and a result column overwrites an input column of the same name.

Nothing else in Wardline depends on this package.
"""
