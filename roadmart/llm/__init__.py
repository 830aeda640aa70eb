"""Operators for preparing text corpora: filtering, deduplication, mixing, scoring and packing."""
