"""Preparation of text corpora for language-model training: filters, deduplication, search, mixing, tokens."""
