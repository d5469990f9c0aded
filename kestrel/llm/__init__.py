"""Operators for preparing text corpora: de-duplication, filtering, packing, storage and search."""
