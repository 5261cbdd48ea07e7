"""Reusable DataFrame operators: deduplication, numbering, checks, sketches, graphs."""
