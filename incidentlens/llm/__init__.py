"""Preparing text corpora for language-model training: web archives, sharding,
decontamination, near duplicates, filters, classifiers and sequence packing."""
