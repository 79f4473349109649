"""Text preprocessing for language model training: filtering, deduplication, mixing and tokenizing.

Operators take documents with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

- All input rows and columns are preserved, and output columns are appended. An input column with
  the same name as an output column is overwritten; no other column names are reserved.
- Null text is treated as empty, and text is never truncated.
- A ``doc_id`` may be null or duplicated. Where order matters, documents sort by id, nulls last.
- Empty input produces an empty result with the usual schema.
"""
