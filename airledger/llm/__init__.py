"""Corpus operators: preparing text documents and web pages as language-model training data.

Each operator takes a DataFrame, reads only the columns it is told to, and returns a narrow
table keyed by the document id, so extra columns of any name pass by unharmed.
"""
