"""Preparing text corpora for language-model training: copies, filters, mixing, packing, scoring and search."""
