"""Preparing text corpora for language-model training: deduplication, quality, privacy, mixing and sharding."""
