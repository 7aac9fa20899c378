"""Preparing text corpora for training language models.

Each module holds one operator with a general interface and the corpus job
that applies it to the tables of a data folder.
"""
