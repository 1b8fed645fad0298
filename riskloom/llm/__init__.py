"""Operators that prepare text corpora for training language models.

Operators take DataFrames with ``doc_id`` and ``text`` columns unless documented otherwise. Job
entry points are in :mod:`riskloom.llm.jobs`. Nothing else in riskloom depends on this subpackage.
"""
