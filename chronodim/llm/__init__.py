"""Operators that prepare a text corpus for language-model training.

Each module holds one operator with its own general interface; ``jobs`` applies them with
production parameters to the tables of a data folder. Nothing else in the library imports this
subpackage.
"""
