"""Text corpus preparation for LLM training: extraction, filtering, deduplication, tokenization and data layout.

Every operator processes texts without truncation and returns an empty result with the usual schema for empty input.
Operators that add columns preserve all other input columns, regardless of name; an input column with the same name
as an output column is overwritten. Intermediate tables are written under ``spark.checkpoint.dir``, so no result
depends on a single executor's local disk.
"""
