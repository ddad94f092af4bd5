"""Preparation of training text for language models: filtering, deduplication, tokens."""
