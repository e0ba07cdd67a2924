"""Tokenization, sequence packing and seekable token files."""
