"""Operators that turn raw documents into language-model training data.

Each module holds one operator over a table of documents; ``jobs`` applies
them to the landed ``documents`` table.
"""
