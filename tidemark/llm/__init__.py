"""Operators of a training-data pipeline over documents, pages and embeddings.

Each module holds one operator with its own interface; ``jobs`` binds them to the tables
of a folder.  Nothing else in the library imports this package.
"""
