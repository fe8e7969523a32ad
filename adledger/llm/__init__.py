"""Corpus preparation for language-model training: scoring, cleaning, deduplication, mixing and packing."""
