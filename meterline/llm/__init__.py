"""Preparing text corpora for language-model training: filter, deduplicate, mix, encode and pack."""
