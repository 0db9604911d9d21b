"""Operators that turn a raw corpus into training data for language models.

Each module holds one operator. Nothing else in the library depends on this package.
"""
