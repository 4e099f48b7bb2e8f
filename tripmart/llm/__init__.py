"""Operators that prepare a text corpus for training a language model.

They take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column. Extra columns may have any
name: reports ignore them, and functions that return documents pass them through unchanged. Nothing else in the library
imports this package.
"""
