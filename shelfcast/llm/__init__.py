"""Operators that turn a table of documents into training data for language models.

A document is a row with ``doc_id`` (an integer) and ``text``. All operators share these rules:

* Null text is treated as an empty string, and text is never truncated.
* Operators read only the columns they specify, so other columns may have any name.
* Empty input produces an empty result with the usual schema.
* *Row-wise* operators return a result for every input row, including duplicates and null ids.
* *Keyed* operators identify documents by id. They drop rows with a null id and deduplicate by id,
  keeping the row whose text sorts last (``frames.deduplicate_documents``).
"""
