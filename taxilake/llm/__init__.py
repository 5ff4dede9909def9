"""Operators that prepare large text corpora for training language models.

Every operator takes a DataFrame of documents and the names of its id and text columns, selects only
the columns it needs (so other columns may have any name) and returns ids with its results. Words are
runs of characters other than ASCII white space unless an operator says otherwise.
"""
