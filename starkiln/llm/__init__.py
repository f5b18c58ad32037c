"""Text preprocessing for language model training: filtering, deduplication, mixing, tokenization and packing.

This package depends on the rest of starkiln, but no other part of starkiln depends on it.
"""
