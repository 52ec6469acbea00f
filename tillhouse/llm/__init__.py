"""Text preparation for language model training: filtering, deduplication, scoring and packaging.

Nothing else in the library imports this package. Unless documented otherwise, each operator takes
a DataFrame with ``doc_id`` and ``text`` columns and handles edge cases such as nulls and duplicate
IDs as described in ``support.corpus``.
"""
