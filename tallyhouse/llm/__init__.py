"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, every operator follows these conventions:

- It takes a DataFrame of documents with `doc_id` and `text`, preserves all rows and columns, and adds
  its result columns. A result column overwrites an input column of the same name.
- Null text is treated as an empty string, and text is never truncated.
- A document is identified by (`doc_id`, `text`). Duplicate rows count as one document and all receive
  the same result. A null `doc_id` is never preferred when selecting among ids.
- Empty input produces an empty result with the same schema.
"""
