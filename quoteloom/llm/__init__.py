"""Corpus preparation for LLM training: filtering, deduplication, mixing and tokenization.

The operators take a DataFrame of documents with a long ``doc_id`` and a string ``text``. Unless
documented otherwise:

- null text is treated as empty, and text is never truncated;
- a word is a run of characters other than ASCII whitespace;
- each input row produces one output row, even if its ``doc_id`` is null or duplicated, and null
  ``doc_id`` values sort last;
- extra input columns are ignored, regardless of their names;
- empty input produces an empty result with the usual schema.
"""
