"""Operators for preparing large text corpora: filtering, deduplication, mixing, scoring and encoding."""
