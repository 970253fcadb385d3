"""Prepare language model training data from crawled pages and documents.

Nothing else in the library depends on this package.
"""
