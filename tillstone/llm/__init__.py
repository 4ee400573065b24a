"""Operators that turn raw pages, documents and chats into training data for language models.

Nothing else in the library depends on this package. ``jobs`` applies each operator to a directory of tables.
"""
