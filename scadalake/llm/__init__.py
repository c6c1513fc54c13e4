"""Operators that prepare text for language-model training.

Each module holds one operator over a table of texts, pages or conversations;
``queries`` applies them to the tables of a data folder. Nothing else in the
library imports this package.
"""
