"""Operators that prepare text corpora for training language models.

Each module holds one operator with a DataFrame-in, DataFrame-out interface and a
``run_*`` function that applies it to a folder of tables.
"""
