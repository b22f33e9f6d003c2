"""Operators that prepare a text corpus for training language models.

Most take a DataFrame of documents with the columns ``doc_id`` and ``text``. Nothing else in the library
depends on this subpackage.
"""
