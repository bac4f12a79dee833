"""Corpus preparation for language-model training: text cleaning, deduplication, scoring and packing."""
