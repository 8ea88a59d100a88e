"""Operators for cleaning and mixing text corpora for language-model training.

Each module holds one operator; ``queries`` applies them to the tables of a
folder. Nothing else in the library imports this package.
"""
