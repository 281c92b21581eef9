"""Operators that prepare text, conversations and embeddings for training language models.

The package stands alone: nothing else in the library imports it.
"""
