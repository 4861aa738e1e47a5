"""Preparation of language-model training data: formatting, filtering, deduplication and encoding."""
