"""Operators for preparing text corpora: filtering, deduplication, sharding, archives and encoding."""
