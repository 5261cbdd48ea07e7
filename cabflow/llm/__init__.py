"""Preparation of language-model training text: cleaning, deduplication, mixing, packing.

Every operator takes and returns DataFrames and keeps working tables in the session's
shared folder. Nothing else in the library imports this subpackage.
"""
