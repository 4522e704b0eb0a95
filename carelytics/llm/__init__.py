"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames of documents, and the function
that applies it to a folder of tables.  Nothing else in the library imports
this subpackage.
"""
