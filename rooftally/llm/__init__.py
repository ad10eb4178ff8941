"""Text corpus preparation for language model training: filtering, deduplication, tokenization, packing, scoring.

A documents table has an integer ``doc_id`` and a string ``text``; null text is always treated as empty.
Other columns never affect the results. Operators that return full documents pass those columns through,
overwriting only the ones whose names collide with their output columns.
"""
