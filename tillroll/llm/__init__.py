"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Reports select only the columns
they need, and filters pass all columns through, so additional columns may have any name.
"""
