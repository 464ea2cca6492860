"""Corpus preprocessing for language model training: filtering, deduplication, packing and archives.

Nothing else in the library depends on this package. README.md in this folder describes each operator.
"""
