"""Preparing text corpora for training: cleaning, deduplication, search, mixing and packing."""
