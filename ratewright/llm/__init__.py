"""Operators for preparing text corpora for language-model training.

Each module holds one operator over a table of documents (or vectors):
``quality``, ``repetition``, ``secret_scan``, ``mixing``, ``simhash``,
``paragraphs``, ``vectors_dedup``, ``language_model``, ``bpe`` and
``token_files``. ``jobs`` applies them to whole tables. Nothing else in the
library imports this subpackage.
"""
