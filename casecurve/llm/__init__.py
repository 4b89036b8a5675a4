"""Operators that prepare a text corpus for training a language model.

This subpackage is optional: it depends on the library's shared helpers, but nothing else in the library depends on it.
"""
