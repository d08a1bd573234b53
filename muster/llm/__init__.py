"""Operators that turn a raw text corpus into training data for language models.

Each module implements one DataFrame-to-DataFrame operator. ``kernels`` contains their task-local
computations, ``support`` their shared utilities, and ``queries`` runs them on a table directory.
"""
