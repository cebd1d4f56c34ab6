"""Operators that prepare text for training language models: scoring, deduplication, encoding."""
