"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents (or pages) and the
job that applies it to a whole folder of tables.
"""
