"""I/O for tables, text files, line formats, quarantined records and shared scratch space."""
