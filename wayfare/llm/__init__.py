"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames; ``jobs`` applies them to a data
folder. Nothing else in the library depends on this subpackage.
"""
