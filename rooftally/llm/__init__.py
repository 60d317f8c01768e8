"""Prepare text corpora for language model training: deduplication, filtering, mixing and sharding.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text`` column.
Unless documented otherwise, all operators follow these rules:

- Null text is treated as empty, and text is processed in full regardless of length.
- Every row is treated as a document, even if its ``doc_id`` is null or duplicated.
- Empty input produces an empty result with the usual output schema.
- Extra columns never affect the result, regardless of their names. Operators that pass input
  columns through overwrite any whose name collides with a column they add.

Nothing else in the library depends on this package.
"""
