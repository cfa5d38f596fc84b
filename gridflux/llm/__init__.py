"""Text-corpus operators: scoring, filtering, deduplication, extraction, sharding and packing."""
