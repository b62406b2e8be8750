"""Preparation of language-model training data: search, deduplication, filtering, formatting, packing."""
