"""Operators that turn a raw text corpus into training data for language models.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise, they handle edge cases as follows:

- Null text is treated as an empty string, and long text is never truncated.
- A null ``doc_id`` sorts last.
- The output has one row per input row. Duplicate rows get the same result; rows with the same id
  but different text are evaluated separately.
- Extra columns pass through unchanged, unless an output column of the same name replaces them.
- Empty input returns an empty DataFrame with the usual output schema.
"""
