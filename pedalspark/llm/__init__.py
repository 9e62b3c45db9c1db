"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames of documents (``doc_id``, ``text``, ...) or web
pages; ``queries`` applies them with production settings to stored tables.
"""
