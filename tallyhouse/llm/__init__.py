"""Text corpus preprocessing for language-model training: filtering, deduplication, scanning and token output.

Operators take a DataFrame of documents with a bigint ``doc_id`` and a string ``text``. They all follow
these conventions, and each documents any additional behavior:

- Null text is treated as empty, and text is never truncated, regardless of length.
- IDs may be null or duplicated. Each input row is treated as a separate document.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect the result. Columns added by an operator overwrite input
  columns of the same name.
"""
