"""Operators that turn web pages, documents and chats into training data for language models.

Nothing else in the library depends on this package.
"""
