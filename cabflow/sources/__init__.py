"""Reading and writing: landing tables and files, the zone lookup, the lake, raw tables."""
