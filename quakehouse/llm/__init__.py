"""Operators that turn a table of documents into training data for language models.

This package uses the library's shared helpers, but no other package imports it.
"""
