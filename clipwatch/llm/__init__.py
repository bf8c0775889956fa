"""Preprocessing of text corpora, such as transcripts or crawled pages, for language model training.

Operators take *documents*: any DataFrame with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise, they handle edge cases as follows:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Rows with a null ``doc_id`` are retained and sort last.
- Other columns may have any name. They are either ignored or passed through unchanged.
- Empty input produces empty output.
"""
