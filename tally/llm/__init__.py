"""Operators that turn raw web text into training data for language models.

Each module holds one operator and the table query built on it: quality rules,
language identification, near-duplicate detection, personal data, packing,
web archives, vector search, subword encoding, token files, a quality
classifier, phrases, fingerprints and token alignment.
"""
