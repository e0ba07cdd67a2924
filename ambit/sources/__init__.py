"""Readers, parsers and the versioned store that jobs write to."""
