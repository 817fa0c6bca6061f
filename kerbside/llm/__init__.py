"""Preparing text for language models: de-duplication, filtering, scoring, formatting, sharding and packing."""
