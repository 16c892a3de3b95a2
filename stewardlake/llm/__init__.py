"""Text corpus preparation for LLM training: filtering, deduplication, redaction, tokenization and sharding.

Nothing else in the library imports this package. Operators that add columns overwrite input columns of the same name
and preserve all others.
"""
