"""Operators that prepare text corpora and embeddings for model training.

Every operator takes DataFrames and returns DataFrames; ``queries`` applies them
to the tables ``documents`` and ``embeddings`` of a folder.
"""
