"""Operators that prepare text and embeddings for training language models.

Each module holds one operator with a general interface; ``jobs`` applies
them to whole tables. Nothing else in the library imports this subpackage.
"""
