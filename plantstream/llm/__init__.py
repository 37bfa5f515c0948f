"""Preparing text corpora for language models: deduplication, decontamination, tokens, packing."""
