"""Prepare a text corpus for language-model training: filter, deduplicate, redact, encode.

Every operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless
documented otherwise, all operators follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Every input row produces a result, including duplicate rows and rows with a null ``doc_id``.
- Additional columns do not affect the result, regardless of their names.
- Empty input produces an empty result with the usual output schema.
"""
