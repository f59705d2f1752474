"""Operators that prepare text corpora for training language models.

Each module holds one operator over a ``documents``-like table (``doc_id``, ``text``)
and the job that applies it to a data folder. ``byte_arrays`` holds the vectorised text
helpers they share.
"""
