"""Operators for preparing large text collections: deduplication, quality and
secret checks, page extraction, mixing, and tokenization."""
