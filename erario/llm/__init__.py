"""Operators that turn a raw text corpus into training data for language models.

Input documents must have `doc_id` and `text` columns, and some operators also require `source`.
Unless documented otherwise, all operators follow these rules:

- Each input row produces one output row, so duplicates are preserved and empty input produces an
  empty DataFrame with the usual output schema.
- Null text is treated as empty, and stays null if the text is returned. Text is never truncated:
  the only size limit is that a single document must fit in a task's memory.
- Extra columns pass through unchanged, unless overwritten by an output column of the same name.

Nothing else in the library depends on this subpackage.
"""
