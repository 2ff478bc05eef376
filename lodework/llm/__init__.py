"""Preparing training data for language models: filtering, deduplication, formatting, tokenising and output.

Nothing else in the library depends on this package.
"""
