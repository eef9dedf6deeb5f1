"""Operators for preparing text corpora for language-model training.

Each module holds one operator and the job that applies it to the tables of a
folder.  Nothing outside this subpackage imports it.
"""
