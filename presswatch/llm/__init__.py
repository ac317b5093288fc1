"""Operators that prepare text corpora for training language models.

Each module holds one operator over a documents table (``doc_id``, ``text``,
``lang``, ``source``); ``jobs`` runs them over a folder of stored tables.
"""
