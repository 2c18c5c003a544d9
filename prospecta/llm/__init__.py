"""Preparing text corpora for language-model training.

Every operator takes and returns DataFrames and keeps working when one source, host or
group of copies holds a large share of the rows. ``queries`` applies each operator to
the ``documents`` or ``pages`` table of a folder.
"""
