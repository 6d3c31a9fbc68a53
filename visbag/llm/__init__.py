"""Operators for preparing text corpora for language-model training.

Each module holds one operator with a general interface, and ``jobs`` applies
them to the standard tables (``documents``, ``pages``, ``benchmark``,
``labels``).
"""
