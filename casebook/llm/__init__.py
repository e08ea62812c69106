"""Corpus preparation for language-model training: filtering, deduplication, mixing and packing.

All operators in this package follow the same conventions. Documents are processed whole, so task
memory scales with the longest one. Empty input returns an empty result with the usual schema. Input
columns may have any name; one that collides with an output column is overwritten.
"""
