"""Operators that turn a raw text corpus into training data for language models.

A documents table has `doc_id` and `text` columns, plus any others. Unless documented otherwise,
all operators follow these rules:

- Null text is treated as an empty string, and text is never truncated.
- Null and duplicate `doc_id` values are allowed; each row is a separate document.
- Extra columns pass through, but are overwritten by output columns of the same name.
- Empty input produces an empty result with the same schema as any other result.

Nothing else in the library imports this subpackage.
"""
