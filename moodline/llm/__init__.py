"""Operators that prepare text corpora for training language models.

Each module holds one operator; ``queries`` applies them to the ``documents``
table.  Words are everywhere the maximal runs of characters other than space,
tab, line feed, vertical tab, form feed and carriage return.
"""
