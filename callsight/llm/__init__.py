"""Text preprocessing for LLM training: filtering, deduplication, tokenization and formatting.

Operators read the ``doc_id`` and ``text`` input columns. Annotation operators return ``doc_id``
plus their own output columns, and filter operators preserve the input schema, so other input
columns never cause name collisions.
"""
