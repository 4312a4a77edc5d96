"""Preparation of text corpora for language-model training, as Spark jobs.

Every operator takes a DataFrame of documents with the columns ``doc_id``
(integer) and ``text``; other columns are ignored unless an operator names
them.  ``doc_id`` identifies a document.  A null text counts as empty.
"""
