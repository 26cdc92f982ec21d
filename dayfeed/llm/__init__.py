"""Operators that prepare text, vectors and urls for training language models.

Each module holds one operator; :mod:`dayfeed.llm.queries` applies each of them
to the tables of a folder.  Operators read only the columns named in their
arguments and return their own columns beside the row's id, so further columns
of the input, whatever their names, never clash with theirs.
"""
