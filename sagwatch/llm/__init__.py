"""Text corpus preprocessing for language model training: filtering, deduplication and tokenisation.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise, each returns
one row per input row, including duplicates, and passes other columns through, overwriting any that share
a name with an output column. Nothing else in the library depends on this package.
"""
