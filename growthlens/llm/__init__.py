"""Corpus preparation for language-model training.

Each module holds one operator over DataFrames of documents, vectors or pages
and, below it, the job that applies it to the stored tables of a data folder.
Operators read only the columns they are told to, so other columns of the input
never matter, and they keep intermediate tables in the session's shared folder.
"""
