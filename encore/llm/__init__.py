"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function from a frame of documents (or
pages) to a frame of results, with its rules as parameters.  `jobs` applies
them to the tables of a folder.

Documents are rows with at least `doc_id` and `text`.  Unless an operator says
otherwise, a null text counts as an empty one, a null id is kept like any
other value, repeated rows are processed like single ones, an empty table
gives an empty result and further columns are ignored.
"""
