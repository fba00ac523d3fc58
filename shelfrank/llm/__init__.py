"""Operators that prepare a text corpus for language model training.

Each takes a DataFrame of documents with ``doc_id`` (bigint) and ``text`` columns. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Every input row gets a result, including duplicate rows and rows with a null id. Empty input gives empty output.
- Other columns don't affect the result. A pass-through column with the same name as an output column is overwritten.

Nothing else in the library imports this package.
"""
