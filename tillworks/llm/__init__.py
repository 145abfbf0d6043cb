"""Operators that preprocess a text corpus for language model training.

Documents are rows with ``doc_id`` and ``text`` columns. All operators follow these conventions:

- Null text is treated as an empty string, and empty input produces empty output.
- Words are delimited by ASCII whitespace, unless an operator documents otherwise.
- Added columns replace input columns with the same name, matched case-insensitively.
  Other input columns never affect an operator, regardless of their names.
"""
