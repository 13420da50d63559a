"""Training data preparation for language models: filtering, deduplication, mixing and encoding.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Nothing else in the library
imports this package, and only this package requires ``tokenizers`` and ``zstandard``.
"""
