"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this package. Its operators share three conventions:

- Null text is treated as an empty string, and empty input gives an empty result with the usual
  schema.
- When an operator passes input columns through, its output columns replace any with the same name.
  Other input columns never collide with its intermediate columns.
- Intermediate tables are written under `spark.checkpoint.dir`, so they survive executor loss.
"""
