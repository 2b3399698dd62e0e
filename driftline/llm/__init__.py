"""Preparation of language-model training corpora: cleaning, deduplication, mixing, formatting and scoring."""
