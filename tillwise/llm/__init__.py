"""Operators that prepare a text corpus for training language models.

Each module holds one operator with its general interface, and the job of (spark, landing folder)
that applies it to the tables `documents`, `pages` or `embeddings`.
"""
