"""Operators that turn a table of documents into training data for language models.

Nothing else in the library depends on this subpackage. Unlike the rest, it runs Python on the
executors, so they need the dependencies of the ``llm`` extra.

Unless an operator documents otherwise:

- Null text is treated as empty, and text is never truncated, regardless of length.
- Other columns pass through. An output column overwrites any input column of the same name.
- Duplicate rows are preserved and get identical results. Empty input produces empty output.
"""
