"""Operators that turn a raw text corpus into training data for language models.

Each module implements one operator or part of one; see ``docs/corpus.md``. Documents are rows with an
integer ``doc_id`` and a ``text`` column. Nothing else in the library depends on this package.
"""
