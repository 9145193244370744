"""Preparation of text corpora for language-model training: near-duplicates, quality, secrets, mixing, packing, archives."""
