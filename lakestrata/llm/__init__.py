"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions over DataFrames; ``queries`` applies
them to a folder of tables. Unless a docstring says otherwise, a NULL text
counts as empty, extra input columns are ignored, repeated rows give repeated
results, and an empty table gives an empty result.
"""
