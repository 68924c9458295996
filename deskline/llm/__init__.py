"""Operators that prepare a text corpus for training language models.

Each module holds one operator on DataFrames and the job that runs it over
the tables of a folder.  Nothing else in the library imports this package.
"""
