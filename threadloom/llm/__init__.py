"""Corpus preparation for language-model training: tokens, packing, dedup, filtering, scoring."""
