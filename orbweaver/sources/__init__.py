"""Readers, parsers and writers: landing tables, text lines, typed records."""
