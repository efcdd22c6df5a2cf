"""Operators that prepare text, vectors and dialogues for training language models.

Nothing else in the library imports this subpackage. Operators take and return
DataFrames; ``queries`` applies them to the tables of a folder.
"""
