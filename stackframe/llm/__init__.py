"""Operators that prepare text for training language models: filtering, duplicates,
contamination, mixing, scoring and token files. ``jobs`` has one job per operator."""
