"""Preparation of language-model training text: cleaning, deduplication, search, scoring and packing."""
