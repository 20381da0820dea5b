"""Readers: the behaviour topic, catalog tables, text files, synthetic rows."""
