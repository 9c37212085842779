"""Operators that prepare text, web pages and embeddings for language model training.

Nothing else in the library depends on this package. ``queries`` applies each operator to a directory of tables.
"""
