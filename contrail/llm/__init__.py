"""Operators that prepare text corpora for language-model training.

Each module holds one operator and the job that applies it to a folder of
tables.  Operators take DataFrames and column names, read whole texts and
return DataFrames; nothing outside this package depends on it.
"""
