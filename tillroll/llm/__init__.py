"""Operators for preparing language-model training data.

Every operator takes and returns DataFrames; ``queries`` holds the jobs that
apply them to the tables of one folder.  Nothing else in the library depends
on this package.
"""
