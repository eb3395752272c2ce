"""Operators that prepare a text corpus for training language models.

They use the library's general helpers, and nothing else in the library depends on them.
"""
